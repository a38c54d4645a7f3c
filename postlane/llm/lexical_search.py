"""Ranked lexical search: the best documents for each query by their shared terms, exactly.

Every task indexes its own documents, a block at a time: for each query term a posting list
in the order of the documents, with each posting's share of the score and a sparse table
that names the largest share in any range of the list.  For a query, the sum of its terms'
largest shares bounds the score of every document in an interval.  The search starts with
the whole block and always takes the most promising intervals: it scores the document with
the largest single share, splits the interval there, and bounds both sides anew.  It ends
when no interval can reach the scores already found, so most documents are never scored
and none that belongs into the result is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlane.llm.common import documents, written

#: Documents that are indexed at a time.
BLOCK = 1 << 13
#: Queries that one pass over the documents answers, about.
QUERIES = 1 << 10
#: Intervals that are split at a time.
WIDTH = 256
#: Tasks whose results are merged at a time before the last merge.
BUNDLE = 256
#: Letters and digits, with A-Z lower-cased, and all bytes of other characters; anything else separates terms.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


class Block:
    """Posting lists of some documents, all in one array, with a sparse table of their largest entries."""

    def __init__(self, size: int, term: np.ndarray, place: np.ndarray, value: np.ndarray, n_terms: int):
        order = np.argsort(term.astype(np.int64) * size + place)
        self.size, self.place, self.value = size, place[order], value[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.largest = [np.arange(len(term), dtype=np.int32)]
        for k in range(int(np.diff(self.start).max(initial=1)).bit_length() - 1):
            left, right = self.largest[k][:-1 << k], self.largest[k][1 << k:]
            self.largest.append(np.where(self.value[left] >= self.value[right], left, right))
        lengths = np.array([len(level) for level in self.largest])
        self.level_start = np.cumsum(lengths) - lengths
        self.largest = np.concatenate(self.largest)

    def best(self, term: np.ndarray, uses: np.ndarray, wanted: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the `wanted` best documents for a query, of those that reach `floor`.

        Of equal scores the first places count as better.
        """
        there = self.start[term + 1] > self.start[term]
        term, uses = term[there], uses[there][:, None]
        before = np.zeros((len(term), self.size + 1), np.int32)  # where each list stands before each document
        for row, t in zip(before, term):
            row[self.place[self.start[t]: self.start[t + 1]] + 1] = 1
        before = np.cumsum(before, axis=1, dtype=np.int32) + self.start[term][:, None]

        def score(at: np.ndarray) -> np.ndarray:
            here = before[:, at]
            held = before[:, at + 1] > here
            return (self.value[np.where(held, here, 0)] * held * uses).sum(axis=0)

        def bound(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Rows: start, end, the score that no document between them exceeds, where to split."""
            a, b = before[:, low], before[:, high]
            held = b > a
            level = np.frexp(np.where(held, b - a, 1))[1] - 1
            row = self.level_start[level]
            left, right = (self.largest[np.where(held, row + x, 0)] for x in (a, b - (1 << level)))
            top = np.where(self.value[left] >= self.value[right], left, right)
            share = self.value[top] * held * uses
            return np.stack((low, high, share.sum(axis=0), self.place[top[share.argmax(axis=0), np.arange(len(low))]]))

        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        open_ = bound(np.array([0]), np.array([self.size])) if len(term) else np.empty((4, 0), np.int64)
        while (open_ := open_[:, open_[2] >= floor]).shape[1]:
            if open_.shape[1] > WIDTH:
                open_ = open_[:, np.argpartition(-open_[2], WIDTH)]
            (low, high, _, split), open_ = open_[:, :WIDTH], open_[:, WIDTH:]
            places, scores = np.append(places, split), np.append(scores, score(split))
            if len(scores) > wanted:
                order = np.lexsort((places, -scores))[:wanted]
                places, scores = places[order], scores[order]
                floor = max(floor, int(scores[-1]))
            low, high = np.append(low, split + 1), np.append(split, high)
            some = low < high
            open_ = np.append(open_, bound(low[some], high[some]), axis=1)
        reach = scores >= floor
        return places[reach], scores[reach]


def _summed(docs: DataFrame, text_col: str, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and for each query term the documents that hold it."""
    known, filled, length = number.keys(), len(number), len(number) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = terms(text)
                total.update(number[t] for t in known & set(found))
                total[filled] += bool(found)
                total[length] += len(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())],
                                         ["term", "amount"])

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "term int, amount long")
    sums = {r["term"]: r["amount"] for r in parts.groupBy("term").agg(F.sum("amount").alias("amount")).collect()}
    return sums.get(filled, 0), sums.get(length, 0), np.array([sums.get(i, 0) for i in range(filled)], np.int64)


def _best_of(rows: DataFrame, top: int, *group: str) -> DataFrame:
    """The rows with the highest scores of each group, with their rank; equal scores go by id, null ids last."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _answers(docs: DataFrame, id_col: str, text_col: str, queries: list[Counter[bytes]], top: int) -> DataFrame:
    """(query, id, score, rank) of the best documents for queries that are given as terms with their uses."""
    number: dict[bytes, int] = {}
    for query in queries:
        for t in query:
            number.setdefault(t, len(number))
    filled, length, holders = _summed(docs, text_col, number)
    weight = np.floor(1000 * np.log((2 * filled + 2) / (2 * holders + 1))).astype(np.int64)
    wanted = [(i, np.array([number[t] for t in q]), np.array(list(q.values()))) for i, q in enumerate(queries) if q]

    def entries(ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, Block]:
        """The documents in the order of their ids, indexed."""
        order = pc.sort_indices(ids)
        term, uses, place, sizes = [], [], [], []
        for at, text in enumerate(texts.take(order).to_pylist()):
            found = terms(text)
            counts = Counter(map(number.get, found))
            counts.pop(None, None)
            term += counts
            uses += counts.values()
            place += [at] * len(counts)
            sizes.append(len(found))
        term, uses, place = (np.array(x, np.int64) for x in (term, uses, place))
        long = 75 + (25 * np.array(sizes, np.int64) * filled) // max(length, 1)
        value = weight[term] * ((1_000_000_000 * uses) // (1000 * uses + 12 * long[place]))
        return ids.take(order), Block(len(sizes), term, place, value, len(number))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.ones(len(queries), np.int64)  # scores below are beaten by enough documents of this task
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, block = entries(*batch.slice(at, BLOCK).columns)
                found = [(i, *block.best(t, uses, top, int(floor[i]))) for i, t, uses in wanted]
                for i, _, scores in found:
                    if len(scores) == top:
                        floor[i] = max(floor[i], scores.min())
                query = np.repeat([i for i, _, _ in found], [len(s) for _, _, s in found]).astype(np.int32)
                places, scores = (np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(places)), pa.array(scores)],
                                                 ["query", "id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"query int, id {dict(rows.dtypes)['id']}, score long")
    bundled = found.withColumn("bundle", F.floor(F.spark_partition_id() / BUNDLE))
    return _best_of(_best_of(bundled, top, "query", "bundle"), top, "query")


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `top` documents with the highest scores for every query.

    Terms are runs of letters, digits and non-ASCII characters, without regard to the case of
    A-Z.  A document's score sums its share of each of the query's terms, repeats included:
    rare terms weigh more, further uses of a term add less and less, and long documents
    need more of them.

    Returns query_id, rank (from 1), id_col and score.  Only scores above 0 are listed; equal
    scores go by ascending id.  Null texts have no terms: as documents they are never found,
    as queries they find nothing.  Each row of `queries` gets an answer of its own, also
    where ids repeat, and repeated documents are listed each.  Other columns are not read.
    Empty tables give an empty result.

    The documents are read twice for about QUERIES queries at a time.
    """
    rows = written(queries.select(F.col(query_id).alias("query_id"), F.col(query_text).cast("binary").alias("text")), "queries")
    passes = -(-rows.count() // QUERIES)
    dealt = F.pmod(F.xxhash64("query_id", "text"), F.lit(max(passes, 1)))
    answers = None
    for number in range(max(passes, 1)):
        asked = rows.filter(dealt == number).collect()
        names = docs.sparkSession.createDataFrame([(i, r["query_id"]) for i, r in enumerate(asked)],
                                                  f"query int, `{query_id}` {dict(rows.dtypes)['query_id']}")
        found = _answers(docs, id_col, text_col, [Counter(terms(r["text"])) for r in asked], top)
        found = found.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(id_col), "score")
        answers = found if answers is None else answers.union(found)
    return answers


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return search(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
