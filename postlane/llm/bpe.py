"""Byte-pair encoding by speculation: guess each word's tokens, verify them, merge only where the guess fails.

The greedy guess takes the longest vocabulary entry at each place of a word.  A sequence of
tokens is the word's encoding exactly when every two neighbours, joined and encoded on their
own, fall apart into the same two tokens again.  New words are therefore verified together:
one vectorised lookup over all their neighbouring pairs.  Only the words with a pair that
fails go through the merge rules one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlane.llm.common import documents

#: How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: New words after which those that weren't met since the last time are forgotten, and the characters of texts that it takes in between two verifications.
REMEMBERED = 150_000
CHARS = 1 << 20
#: Pairs of tokens after which those outside the words at hand are forgotten.
REMEMBERED_PAIRS = 4_000_000
#: Bytes from which a word's merges are kept in a heap; for shorter words a plain list is faster.
LONG_WORD = 200
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
NO_RULE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec, letters = json.loads(vocabulary), byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        # For two neighbours the rank of their merge, with the new token's id in the low bits.
        self.rules = {(self.ids[a], self.ids[b]): n << ID_BITS | self.ids[a + b]
                      for n, (a, b) in enumerate(tuple(map(as_bytes, m)) for m in merges)}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        size = max([*self.ids.values(), *self.specials.values()]) + 1
        self.pieces = [b""] * size
        for piece, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.specials.items())]:
            self.pieces[i] = piece
        # Length of the longest token that starts with the same four bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 3))
        self.known = {t: np.uint32(i).astype("<u4").tobytes() for t, i in self.specials.items()}
        self.older: dict[str, bytes] = {}
        # Sorted codes of pairs (and single tokens, paired with `size`) seen so far, and whether they stand.
        self.codes, self.stands, self.size = np.empty(0, np.int64), np.empty(0, bool), size

    def merged(self, word: bytes) -> list[int]:
        """The exact encoding: merges the neighbours of the lowest rank, leftmost first, until no rule fits."""
        if len(word) >= LONG_WORD:
            return self.merged_by_heap(word)
        tokens, rules = list(map(self.single.__getitem__, word)), self.rules
        due = [rules.get(p, NO_RULE) for p in zip(tokens, tokens[1:])]
        while due and (rule := min(due)) != NO_RULE:
            at = due.index(rule)
            tokens[at: at + 2] = [rule & ID_MASK]
            del due[at]
            if at:
                due[at - 1] = rules.get((tokens[at - 1], tokens[at]), NO_RULE)
            if at < len(due):
                due[at] = rules.get((tokens[at], tokens[at + 1]), NO_RULE)
        return tokens

    def merged_by_heap(self, word: bytes) -> list[int]:
        """The same encoding for words of any length: each merge looks at its two neighbours only.

        Merged tokens stay at the place of their first byte; the places that they swallow become -1.
        """
        tokens, rules, size = list(map(self.single.__getitem__, word)), self.rules, len(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        due = [*(rules.get(p, NO_RULE) for p in zip(tokens, tokens[1:])), NO_RULE]
        heap = [(rule, at) for at, rule in enumerate(due) if rule != NO_RULE]
        heapify(heap)
        while heap:
            rule, at = heappop(heap)
            if due[at] != rule:
                continue
            gone, end = after[at], after[after[at]]
            tokens[at], tokens[gone], due[gone], after[at] = rule & ID_MASK, -1, NO_RULE, end
            if end < size:
                before[end] = at
            for left, right in ((before[at], at), (at, end)):
                if left >= 0:
                    due[left] = rules.get((tokens[left], tokens[right]), NO_RULE) if right < size else NO_RULE
                    if due[left] != NO_RULE:
                        heappush(heap, (due[left], left))
        return [t for t in tokens if t >= 0]

    def guess(self, word: bytes) -> list[int]:
        """Longest vocabulary entry first."""
        tokens, at, find, reach = [], 0, self.ids.get, self.reach.get
        while at < len(word):
            end = at + reach(word[at: at + 4], 3)
            while (i := find(word[at:end])) is None:
                end -= 1
            tokens.append(i)
            at = min(end, len(word))
        return tokens

    def compatible(self, codes: np.ndarray) -> np.ndarray:
        """Whether the pairs with these codes stay as they are; each pair is merged once to find out."""
        distinct, back = np.unique(codes, return_inverse=True)
        new = distinct[~np.isin(distinct, self.codes, assume_unique=True)]
        if len(new):
            found = []
            for left, right in zip((new // (self.size + 1)).tolist(), (new % (self.size + 1)).tolist()):
                pair = [left] if right == self.size else [left, right]
                found.append(self.merged(b"".join(self.pieces[i] for i in pair)) == pair)
            if len(self.codes) > REMEMBERED_PAIRS:
                needed = np.isin(self.codes, distinct, assume_unique=True)
                self.codes, self.stands = self.codes[needed], self.stands[needed]
            places = np.searchsorted(self.codes, new)
            self.codes, self.stands = np.insert(self.codes, places, new), np.insert(self.stands, places, found)
        return self.stands[np.searchsorted(self.codes, distinct)][back]

    def learn(self, words: list[str]) -> None:
        """Encodes new words: guesses, verifies all pairs at once, and merges the words that fail."""
        raw = [w.encode("utf-8", "replace") for w in words]
        guesses = [self.guess(w) for w in raw]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        # A word's last token has no right neighbour: it is checked on its own.
        after = np.append(tokens[1:], self.size)
        after[np.cumsum(sizes) - 1] = self.size
        good = np.logical_and.reduceat(self.compatible(tokens * (self.size + 1) + after), np.cumsum(sizes) - sizes)
        for word, data, guess, fits in zip(words, raw, guesses, good.tolist()):
            self.known[word] = np.array(guess if fits else self.merged(data), "<u4").tobytes()

    def split(self, text: str) -> list[str]:
        """Words, with special tokens in the text as words of their own."""
        if not any(t in text for t in self.specials):
            return WORDS.findall(text)
        return [w for part in self.special.split(text) for w in ([part] if part in self.specials else WORDS.findall(part))]

    def recall(self, words: set[str]) -> None:
        """Makes the tokens of these words known; keeps memory bounded by dropping words long unseen."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {t: self.known[t] for t in self.specials}
        missing = words.difference(self.known)
        met = missing.intersection(self.older)
        self.known.update((w, self.older[w]) for w in met)
        if new := list(missing.difference(met)):
            self.learn(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        while at < len(texts):
            split, chars = [], 0
            while at < len(texts) and (not split or chars + len(texts[at]) <= CHARS):
                split.append(self.split(texts[at]))
                chars += len(texts[at])
                at += 1
            self.recall(set().union(*split))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_pairs(vocabulary: str) -> BytePairs:
    """One encoder for all tasks that a Python worker runs in turn."""
    return BytePairs(vocabulary)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about CHARS bytes together."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0))
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHARS, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(a, b - a)


def tokenize(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Adds token_ids (little-endian unsigned 32-bit integers) and the decoded_text that they stand for.

    Keeps every row; columns of these two names are replaced.  Null texts count as empty and
    have no tokens; repeated rows are encoded alike.  An empty table gives an empty result.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("token_ids", "decoded_text")]
    schema = T.StructType([*kept, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded_text", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared_pairs(vocabulary)
        for part in (part for batch in batches for part in slices(batch, text_col)):
            texts = part.column(part.schema.get_field_index(text_col)).to_pylist()
            ids = pairs.encode([t or "" for t in texts])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())], schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(encode, schema)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once where the job starts and sent with the functions (1 to 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenized_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """For every document: number of tokens, and digests of its token ids and of the text decoded from them."""
    return tokenize(docs.select("doc_id", "text"), read_vocabulary(vocabulary_path)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded_text").cast("binary"), 256)
        .alias("decoded_sha256"))


def token_digests(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the byte-level vocabulary in TOKENIZER_DIR, unless a path is given."""
    return tokenized_documents(documents(spark, source_dir),
                               vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
