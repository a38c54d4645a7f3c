"""Language-model scores from an n-gram trie in Elias-Fano coded, memory-mapped levels.

The first level holds the distinct words of the training texts, by hash, with their counts;
a word's place is its number.  The second holds, for each word, its successors with a
quantised, smoothed probability: monotone pointers lead from a context to the range of its
successors, where the next word is searched.  The third holds the word triples: a pair's place
in the second level together with the number of the word after it, and how often it occurs.
Every level is dealt out in parts by a hash,
so that the successors of a frequent word are spread evenly.  Spark tasks count and write
the parts in the shared folder, and scoring tasks map them, so the model may outgrow any
task's memory.

Probabilities are smoothed with a Dirichlet prior: a context's counts are mixed with PRIOR
words drawn from the word frequencies, and a pair's counts with as many drawn from the pairs.
A triple that training lacks thereby falls back to its last pair, and that to its word.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import documents, lower_ascii, text_of, words_of, written
from postlane.llm.elias_fano import EliasFano, first_at_least
from postlane.session import run_dir

#: Words that the next shorter contexts add to the counts of every context.
PRIOR = 20.0
#: Tokens that a task works on at a time.
STEP = 1 << 20
#: Number of words that training lacks.
UNKNOWN = (1 << 32) - 1
#: Distinct values that log-probabilities are rounded to in each part.
LEVELS = 256


def tokens(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, and one for its end (a line feed, which no word can be)."""
    return F.concat(F.transform(words_of(lower_ascii(text_of(text))), lambda w: F.xxhash64(w)),
                    F.array(F.xxhash64(F.lit("\n"))))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def save_part(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Writes arrays into one new file, 64-byte aligned behind a list of their names, types and places."""
    store, top = _store(folder)
    store.create_dir(top, recursive=True)
    name, at, places = f"{uuid.uuid4().hex}.level", 0, {}
    for key, a in arrays.items():
        places[key] = (a.dtype.str, at, len(a))
        at += -(-a.nbytes // 64) * 64
    head = json.dumps(places).encode()
    head += b" " * (-(len(head) + 8) % 64)
    with store.open_output_stream(posixpath.join(top, name)) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 64))
    return f"{folder}/{name}"


def load_part(path: str) -> dict[str, np.ndarray]:
    """Maps a part's file into memory; a store without files to map is read instead."""
    store, name = _store(path)
    if isinstance(store, fs.LocalFileSystem):
        data = np.asarray(np.memmap(name, np.uint8, "r"))
    else:
        with store.open_input_file(name) as file:
            data = np.frombuffer(file.read(), np.uint8)
    start = 8 + int.from_bytes(data[:8].tobytes(), "little")
    return {k: data[start + at: start + at + n * np.dtype(kind).itemsize].view(kind)
            for k, (kind, at, n) in json.loads(data[8:start].tobytes()).items()}


def _sequence(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano({k: arrays[f"{name}_{k}"] for k in ("shape", "low", "high", "ones")})


def _named(name: str, sequence: EliasFano) -> dict[str, np.ndarray]:
    return {f"{name}_{k}": a for k, a in sequence.arrays.items()}


def word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts of the first level are ranges of hashes."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def pair_part(pairs: np.ndarray, parts: int) -> np.ndarray:
    """Parts of the second and third level mix contexts and successors."""
    return word_part(pairs * np.uint64(0x9E3779B97F4A7C15) ^ (pairs >> np.uint64(29)), parts)


def _coded(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as their distinct values and a code for each, as small as possible."""
    values, code = np.unique(counts, return_inverse=True)
    return {f"{name}_value": values, f"{name}_code": code.astype(np.min_scalar_type(len(values)))}


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does."""
    part = part.astype(np.min_scalar_type(part.max(initial=0)))  # few bits sort in linear time
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1])) if len(part) else []
    for a, b in zip(starts, [*starts[1:], len(order)]):
        yield int(part[order[a]]), order[a:b]


@dataclass
class NgramTrie:
    """The model: where its parts lie, and the totals that smoothing needs."""

    words: dict[int, tuple[str, int]]
    parts: int
    total: int
    distinct: int
    pairs: dict[int, tuple[str, int]] = field(default_factory=dict)
    triples: dict[int, str] = field(default_factory=dict)

    @cached_property
    def _word_levels(self) -> dict[int, tuple[EliasFano, np.ndarray, int]]:
        loaded = {p: (load_part(path), first) for p, (path, first) in self.words.items()}
        return {p: (_sequence(a, "word"), a["count"], first) for p, (a, first) in loaded.items()}

    @cached_property
    def _pair_levels(self) -> dict[int, tuple[EliasFano, EliasFano, dict[str, np.ndarray], int]]:
        loaded = {p: (load_part(path), first) for p, (path, first) in self.pairs.items()}
        return {p: (_sequence(a, "context"), _sequence(a, "pointer"), a, first) for p, (a, first) in loaded.items()}

    @cached_property
    def _triple_levels(self) -> dict[int, tuple[EliasFano, dict[str, np.ndarray]]]:
        loaded = {p: load_part(path) for p, path in self.triples.items()}
        return {p: (_sequence(a, "triple"), a) for p, a in loaded.items()}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, UNKNOWN where training lacks it."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number = np.full(len(distinct), UNKNOWN, np.uint32)
        for p, at in by_part(word_part(distinct, self.parts)):
            if p in self._word_levels:
                words, _, first = self._word_levels[p]
                found = words.find(distinct[at])
                number[at[found >= 0]] = found[found >= 0] + first
        return number[back]

    def count_of(self, numbers: np.ndarray) -> np.ndarray:
        """Training counts of words by their numbers."""
        levels = sorted(self._word_levels.values(), key=lambda level: level[2])
        part = np.searchsorted([first for _, _, first in levels], numbers, side="right") - 1
        out = np.zeros(len(numbers), np.int64)
        for p, at in by_part(part):
            out[at] = levels[p][1][numbers[at].astype(np.int64) - levels[p][2]]
        return out

    def word_log(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of a word by its count alone; unknown words share that of half a count."""
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def find_pairs(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place (-1: unknown), training count and stored log10 probability of known words after known contexts."""
        pairs = (context.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)
        distinct, back = np.unique(pairs, return_inverse=True)
        number, count, log = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
        for p, at in by_part(pair_part(distinct, self.parts)):
            if p in self._pair_levels:
                contexts, pointers, level, first = self._pair_levels[p]
                place = contexts.find(distinct[at] >> np.uint64(32))
                at, place = at[place >= 0], place[place >= 0]
                start, end = (x.astype(np.int64) for x in pointers.neighbours(place))
                wanted = (distinct[at] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                found = first_at_least(lambda i: level["successor"][i], start, end, wanted)
                hit = found < end
                hit[hit] = level["successor"][found[hit]] == wanted[hit]
                at, found = at[hit], found[hit]
                number[at], log[at] = found + first, level["value"][level["code"][found]]
                count[at] = level["count_value"][level["count_code"][found]]
        return number[back], count[back], log[back]

    def pairs_of(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for all neighbours among words given by their numbers, which may be unknown."""
        found = np.full(len(number) - 1, -1, np.int64), np.zeros(len(number) - 1, np.int64), np.zeros(len(number) - 1)
        both = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
        for whole, part in zip(found, self.find_pairs(number[both], number[both + 1])):
            whole[both] = part
        return found

    def triple_keys(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        return pair.astype(np.uint64) * np.uint64(self.distinct) + word.astype(np.uint64)

    def triple_count(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Training counts of known words after known pairs."""
        distinct, back = np.unique(self.triple_keys(pair, word), return_inverse=True)
        out = np.zeros(len(distinct), np.int64)
        for p, at in by_part(pair_part(distinct, self.parts)):
            if p in self._triple_levels:
                triples, level = self._triple_levels[p]
                found = triples.find(distinct[at])
                at, found = at[found >= 0], found[found >= 0]
                out[at] = level["count_value"][level["count_code"][found]]
        return out[back]

    def score(self, number: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(known, base, model) for every token but the first two, which are only context.

        `opens` marks the ones that begin a text; only the end before them is their context.
        """
        count = np.zeros(len(number), np.int64)
        count[number >= 0] = self.count_of(number[number >= 0])
        base = self.word_log(count)
        pair, uses, stored = self.pairs_of(number)
        model = np.where(pair >= 0, stored, base[1:] + np.log10(PRIOR / (count[:-1] + PRIOR)))[1:]
        longer = np.flatnonzero((pair[:-1] >= 0) & ~opens)
        seen = np.zeros(len(model), np.int64)
        both = longer[pair[longer + 1] >= 0]
        seen[both] = self.triple_count(pair[both], number[both + 2])
        model[longer] = np.log10((seen[longer] + PRIOR * 10 ** model[longer]) / (uses[longer] + PRIOR))
        return count[2:] > 0, base[2:], model


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("tokens"))
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The batch's words by their numbers (-1: unknown) in steps, and which of them begin a text.

    Each step stands after the two words before it.  A text's first word follows an end.
    """
    packed = np.frombuffer(b"".join(batch.column(batch.schema.get_field_index("words")).to_pylist()), np.uint32)
    for at in range(0, len(packed), STEP):
        step = np.concatenate((packed[at - 2: at] if at else packed[[-1, -1]], packed[at: at + STEP]))
        yield np.where(step == UNKNOWN, -1, step.astype(np.int64)), step[1:-1] == packed[-1]


def number_words(rows: DataFrame, trie: NgramTrie) -> DataFrame:
    """Replaces column `tokens` by `words`: the number of each, packed in four bytes."""
    kept = [c for c in rows.columns if c != "tokens"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, sizes = _hashes(batch), np.asarray(batch.column(batch.schema.get_field_index("tokens")).value_lengths())
            packed = b"".join(trie.look_up(flat[at: at + STEP]).tobytes() for at in range(0, len(flat), STEP))
            ends = 4 * np.cumsum(sizes, dtype=np.int64)
            words = [packed[a:b] for a, b in zip((ends - 4 * sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                                              pa.array(words, pa.binary())], [*kept, "words"])

    schema = "".join(f"`{c}` {t}, " for c, t in rows.dtypes if c != "tokens")
    return rows.mapInArrow(number, f"{schema}words binary")


def pack_keys(keys: np.ndarray) -> bytes:
    """Rising keys as their differences, byte by byte of all keys, so that the shuffle compresses them well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _dealt(keys: np.ndarray, part: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each part: its keys, which rise, and their counts, packed."""
    rows = [(p, pack_keys(keys[at]), counts[at].astype(np.uint32).tobytes()) for p, at in by_part(part)]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*rows) if rows else ([], [], []), (pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])


PACKED = "part int, keys binary, counts binary"


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part in order, and their counts over all rows."""
    keys, back = np.unique(np.concatenate([unpack_keys(x.as_buffer()) for x in table["keys"]]), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
    return keys, np.bincount(back, counts, len(keys)).astype(np.int64)


def train(rows: DataFrame, training: Column) -> tuple[NgramTrie, DataFrame]:
    """Counts words, word pairs and word triples of the rows that `training` holds for, and writes the trie's levels.

    Returns the trie, and all rows with column `words` instead of `tokens`: texts are split and
    their words looked up once, and later passes and the scoring read the numbers.
    """
    spark = rows.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), run_dir(spark, "ngram-trie")
    listed = "part int, path string, entries long, total long"

    def list_row(part: int, arrays: dict[str, np.ndarray], entries: int, total: int) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int32()), "path": [save_part(folder, arrays)],
                         "entries": [entries], "total": [total]})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = _hashes(batch)
            for at in range(0, len(flat), STEP):
                keys, counts = np.unique(flat[at: at + STEP], return_counts=True)
                yield _dealt(keys, word_part(keys, parts), counts)

    def write_words(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table)
        return list_row(table["part"][0].as_py(), {**_named("word", EliasFano.of(keys, 1 << 64)), "count": counts},
                        len(keys), int(counts.sum()))

    found = written(rows.filter(training).select("tokens").mapInArrow(count_words, PACKED).groupBy("part").applyInArrow(
        write_words, listed), "ngram-words").orderBy("part").collect()
    firsts = np.cumsum([0, *(r["entries"] for r in found)]).tolist()
    trie = NgramTrie({r["part"]: (r["path"], first) for r, first in zip(found, firsts)}, parts,
                     sum(r["total"] for r in found), firsts[-1])
    if trie.distinct >= UNKNOWN:
        raise ValueError("word numbers have 32 bits; the texts have more distinct words")

    numbered = written(number_words(rows.withColumn("trains", training), trie), "numbered-words")
    texts = numbered.filter("trains").select("words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step, _ in _steps(batch):
                number = step[1:].astype(np.uint64)
                keys, counts = np.unique((number[:-1] << np.uint64(32)) | number[1:], return_counts=True)
                yield _dealt(keys, pair_part(keys, parts), counts)

    def write_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table)
        context, successor = keys >> np.uint64(32), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        contexts, pointers = np.unique(context, return_index=True)
        before, own = trie.count_of(context), trie.count_of(successor)
        logs = np.log10((counts + PRIOR * 10 ** trie.word_log(own)) / (before + PRIOR))
        value = np.unique(np.quantile(logs, np.linspace(0, 1, LEVELS), method="nearest"))
        code = np.searchsorted((value[1:] + value[:-1]) / 2, logs).astype(np.uint8)
        return list_row(table["part"][0].as_py(), {
            **_named("context", EliasFano.of(contexts, 1 << 32)),
            **_named("pointer", EliasFano.of(np.append(pointers, len(keys)).astype(np.uint64), len(keys) + 1)),
            "successor": successor, "code": code, "value": value, **_coded("count", counts)}, len(keys), int(counts.sum()))

    found = written(texts.mapInArrow(count_pairs, PACKED).groupBy("part").applyInArrow(
        write_pairs, listed), "ngram-pairs").orderBy("part").collect()
    firsts = np.cumsum([0, *(r["entries"] for r in found)]).tolist()
    trie = NgramTrie(trie.words, parts, trie.total, trie.distinct,
                     {r["part"]: (r["path"], first) for r, first in zip(found, firsts)})
    universe = max(1, firsts[-1] * trie.distinct)
    if universe >= 1 << 64:
        raise ValueError("a pair's place and a word's number have 64 bits together; the texts have too many of them")

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, opens in _steps(batch):
                within = np.flatnonzero(~opens)
                pair = trie.find_pairs(number[within], number[within + 1])[0]
                keys, counts = np.unique(trie.triple_keys(pair, number[within + 2]), return_counts=True)
                yield _dealt(keys, pair_part(keys, parts), counts)

    def write_triples(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table)
        return list_row(table["part"][0].as_py(), {**_named("triple", EliasFano.of(keys, universe)), **_coded("count", counts)},
                        len(keys), int(counts.sum()))

    found = written(texts.mapInArrow(count_triples, PACKED).groupBy("part").applyInArrow(
        write_triples, listed), "ngram-triples").collect()
    trie = NgramTrie(trie.words, parts, trie.total, trie.distinct, trie.pairs, {r["part"]: r["path"] for r in found})
    return trie, numbered.drop("trains")


def score_texts(rows: DataFrame, trie: NgramTrie) -> DataFrame:
    """Replaces column `words` by n_tokens, n_known, base_score and score."""
    kept = [c for c in rows.columns if c != "words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = np.asarray(pc.binary_length(batch.column(batch.schema.get_field_index("words")))) // 4
                parts = [np.concatenate(x) for x in zip(*(trie.score(*step) for step in _steps(batch)))]
                starts = np.cumsum(sizes) - sizes
                known, base, model = (np.add.reduceat(x.astype(np.float64), starts) for x in parts)
                yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), *map(
                    pa.array, (sizes.astype(np.int64), known.astype(np.int64), base, model))],
                    [*kept, "n_tokens", "n_known", "base_score", "score"])

    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c != "words")
    return rows.mapInArrow(score, f"{schema}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its log10 probability by a model of four fifths of the documents.

    held_out marks the others.  base_score takes words by their frequency alone.  Null texts
    count as empty: only their end is scored.
    """
    rows = documents(spark, source_dir).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out"), tokens(F.col("text")).alias("tokens"))
    trie, numbered = train(rows, ~F.coalesce("held_out", F.lit(False)))
    return score_texts(numbered, trie).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trie.total).cast("long").alias(
        "train_tokens"), "base_score", "score")
