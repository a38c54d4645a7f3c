"""Lines that many documents share, found through a sharded minimal perfect hash.

Spark counts in how many documents each line occurs, by a 128-bit hash of the line.  A
minimal perfect hash over the hashes that recur gives each a slot in two compact arrays: a
fingerprint and the number of documents.  The arrays are dealt out in shards of bounded size
in the shared folder.  Documents then look up their lines in the arrays, one shard at a time,
so texts are neither shuffled nor joined, and no task holds the whole index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import documents, written
from postlane.llm.ngram_scores import load_part, save_part
from postlane.llm.perfect_hash import PerfectHash
from postlane.session import run_dir

SPACES = b" \t\n\x0b\x0c\r"
#: Hashes that a shard of the index holds, about: 12 MB.
SHARD = 1 << 20
#: Lines that a task looks up at a time.
STEP = 1 << 20


def line_hashes(text: bytes, min_chars: int) -> list[bytes]:
    """A 16-byte hash of each line's key, empty for keys of under `min_chars` characters.

    A key is the line without white space at its ends, with A-Z lower-cased.
    """
    digest = xxhash.xxh3_128_digest
    keys = [line.strip(SPACES) for line in text.lower().split(b"\n")]  # lower() of bytes changes A-Z alone
    return [digest(k) if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)
            else b"" for k in keys]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text or b"" for text in batch.column(0).to_pylist())


def _numbers(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


@lru_cache(maxsize=8)
def _shard(path: str) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    arrays = load_part(path)
    return PerfectHash(arrays), arrays["print"], arrays["documents"]


class LineIndex:
    """Number of documents of every line that occurs in at least `least` of them."""

    def __init__(self, shards: dict[int, str], count: int, least: int):
        self.shards, self.count, self.least = shards, count, least

    def document_counts(self, keys: np.ndarray) -> np.ndarray:
        """For each line hash the number of documents that hold it; 0 where that is below `least`."""
        found, shard = np.zeros(len(keys), np.int64), (keys[:, 0] & np.uint64(self.count - 1)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(rows) and int(shard[rows[0]]) in self.shards:
                perfect, prints, counts = _shard(self.shards[int(shard[rows[0]])])
                slot = perfect.slots(keys[rows])
                rows, slot = rows[slot >= 0], slot[slot >= 0]
                same = prints[slot] == keys[rows, 1]
                found[rows[same]] = counts[slot[same]]
        return found


def index_lines(docs: DataFrame, text_col: str, least: int, min_chars: int) -> LineIndex:
    """Counts the documents of every line and writes the index of those in `least` documents or more."""
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: Counter[bytes] = Counter()
            for text in _texts(batch):
                uses.update(set(line_hashes(text, min_chars)))
            del uses[b""]
            keys = _numbers(list(uses)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(
                np.fromiter(uses.values(), np.int64, len(uses)))], ["low", "high", "documents"])

    uses = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "low long, high long, documents long")
    shared = written(uses.groupBy("low", "high").agg(F.sum("documents").alias("documents")).filter(
        F.col("documents") >= least), "shared-lines")
    shards, folder = 1 << (shared.count() // SHARD).bit_length(), run_dir(spark, "line-index")

    def write(table: pa.Table) -> pa.Table:
        keys = np.column_stack([table[c].to_numpy().view(np.uint64) for c in ("low", "high")])
        perfect, uses = PerfectHash.of(keys), table["documents"].to_numpy()
        slot, prints, counts = perfect.slots(keys), np.empty(len(keys), np.uint64), np.empty(len(keys), np.min_scalar_type(uses.max()))
        prints[slot], counts[slot] = keys[:, 1], uses
        path = save_part(folder, {**perfect.arrays, "print": prints, "documents": counts})
        return pa.table({"shard": table["shard"][:1], "path": [path]})

    dealt = shared.withColumn("shard", F.col("low").bitwiseAND(F.lit(shards - 1)).cast("int"))
    paths = written(dealt.groupBy("shard").applyInArrow(write, "shard int, path string"), "line-index-shards").collect()
    return LineIndex({r["shard"]: r["path"] for r in paths}, shards, least)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10,
                      min_chars: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents without the lines that at least `least` of them share.

    Lines count as the same without white space at their ends and without regard to the case
    of A-Z; those of under `min_chars` characters always stay.  A line that a document repeats
    counts once for it, and all its places go.  Returns one row per input row: the id, the columns named in `carry`,
    the text that is left, n_lines (before) and n_dropped.  A null text counts as empty, which
    is one empty line.  Repeated rows count as documents of their own.  Other columns are not
    read.  An empty table gives an empty result.
    """
    index = index_lines(docs, text_col, least, min_chars)
    rows = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("id"), F.struct(
        *carry).alias("carried") if carry else F.lit(0).alias("carried"))

    def left_of(texts: list[bytes]) -> Iterator[tuple[bytes, int, int]]:
        hashes = [line_hashes(text, min_chars) for text in texts]
        keys = [h for lines in hashes for h in lines if h]
        shared = iter((index.document_counts(_numbers(keys)) > 0).tolist())
        for text, lines in zip(texts, hashes):
            drop = [bool(h) and next(shared) for h in lines]
            yield (b"\n".join(line for line, d in zip(text.split(b"\n"), drop) if not d) if any(drop) else text,
                   len(lines), sum(drop))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = list(_texts(batch)), []
            sizes = np.cumsum([t.count(b"\n") + 1 for t in texts])
            for part in np.split(np.arange(len(texts)), np.searchsorted(sizes, np.arange(STEP, sizes[-1] if texts else 0, STEP))):
                found += left_of([texts[i] for i in part])
            left, lines, dropped = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(lines, pa.int64()), pa.array(
                dropped, pa.int64()), batch.column(1), batch.column(2)], ["left", "n_lines", "n_dropped", "id", "carried"])

    types = dict(rows.dtypes)
    cleaned = rows.mapInArrow(clean, f"left binary, n_lines long, n_dropped long, id {types['id']}, carried {types['carried']}")
    return cleaned.select(F.col("id").alias(id_col), *[F.col(f"carried.{c}").alias(c) for c in carry],
                          F.col("left").cast("string").alias(text_col), "n_lines", "n_dropped")


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its lines, how many of them at least ten documents share, and a digest of the rest."""
    return drop_shared_lines(documents(spark, source_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
