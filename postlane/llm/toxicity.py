"""Toxicity scores from subword embeddings, so that unseen misspellings look familiar.

A word is the bag of its character n-grams.  The vectors of a passage's n-grams are
averaged and go into a linear softmax; vectors and softmax are trained together.  A few
words make a long text toxic, so a text is scored passage by passage and its worst
passage counts.  Labels say only which texts are toxic, not where: training starts with
all passages of toxic texts as examples and then keeps those that it finds toxic itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import documents, text_of, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?\"'()[]*#%&$|<>"
GRAMS = range(3, 6)
BUCKETS = 1 << 18
#: Multipliers that hash the characters of an n-gram to a bucket, and the bits left out of it.
STEP, SPREAD, SHIFT = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - 18)
SIZE = 4
#: Words in a passage; passages overlap by half.
PASSAGE = 8
#: Labelled texts of each class that training reads at most (about).
TRAIN_TEXTS = 1200
#: Passages that the vectors learn from at most (about); each text gives an equal number, or all it has.
TRAIN_PASSAGES = 200_000
#: Passages of a training step, and its size.
BATCH = 256
RATE = 0.2
#: Words of a text that are spelt at a time, which bounds the memory of very long texts.
SPELT = 1 << 16


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of the words, edges marked, and the place of each one's word in the list.

    A word of marks alone has one bucket of its own.
    """
    marked = [f"<{w.strip(EDGES)}>" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(marked)), sizes)
    codes = np.frombuffer("".join(marked).lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) != len(owner):  # a few letters become two in lower case
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    bare = np.flatnonzero(sizes == 2)
    buckets, owners, hashed = [np.zeros(len(bare), np.int64)], [bare], codes
    for n in range(2, GRAMS.stop):
        hashed = hashed[:-1] * STEP + codes[n - 1:]
        if n in GRAMS:
            within = owner[: len(hashed)] == owner[n - 1:]
            buckets.append((hashed[within] * SPREAD >> SHIFT).astype(np.int64))
            owners.append(owner[: len(hashed)][within])
    return np.concatenate(buckets), np.concatenate(owners)


def passages(n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last words of the overlapping passages that cover a text."""
    starts = np.arange(0, max(n_words - PASSAGE // 2, 1), PASSAGE // 2)
    return starts, np.minimum(starts + PASSAGE, n_words)


@dataclass
class Toxicity:
    """The trained model, with the softmax already applied to each bucket's vector."""

    pull: np.ndarray
    bias: float
    slope: float
    shift: float

    def words(self, words: list[str]) -> np.ndarray:
        """Sum and number of the subwords of each word, as two columns."""
        found = [np.zeros((0, 2))]
        for at in range(0, len(words), SPELT):
            part = words[at: at + SPELT]
            buckets, owner = subwords(part)
            found.append(np.stack((np.bincount(owner, self.pull[buckets], len(part)),
                                   np.bincount(owner, minlength=len(part))), axis=1))
        return np.concatenate(found)

    def margin(self, text: str) -> float:
        """By how much the softmax finds the worst passage toxic rather than not.

        A word that repeats the one before it adds nothing, so repetition is no sign of toxicity.
        """
        words = WORD.findall(text)
        if not words:
            return self.bias + min(float(self.pull.min()), 0.0)
        starts, ends = passages(len(words))
        new = np.array([a != b for a, b in zip(words, [None, *words])])
        sums = np.concatenate((np.zeros((1, 2)), np.cumsum(self.words(words) * new[:, None], axis=0)))
        pull, count = (sums[ends] - sums[starts]).T
        return float((pull / np.maximum(count, 1)).max()) + self.bias

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -30, 30))))


def _fit_passages(grams: np.ndarray, owner: np.ndarray, target: np.ndarray, weight: np.ndarray, vectors: np.ndarray,
                  softmax: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
    """Adagrad on the mean vectors of passages; grams are the buckets, owner the passage of each.

    The last row of softmax is its bias.
    """
    bounds = np.searchsorted(owner, np.arange(len(target) + 1))
    moved, turned = np.full(vectors.shape, 1e-8), np.full(softmax.shape, 1e-8)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(target)), max(1, len(target) // BATCH)):
            sizes = bounds[batch + 1] - bounds[batch]
            edges = np.concatenate(([0], np.cumsum(sizes)))
            of = np.repeat(np.arange(len(batch)), sizes)
            own = grams[np.arange(edges[-1]) - edges[of] + bounds[batch][of]]
            mean = np.ones((len(batch), SIZE + 1))
            mean[:, :SIZE] = np.add.reduceat(vectors[own], edges[:-1]) / sizes[:, None]
            logits = mean @ softmax
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= weight[batch][:, None]
            back = error @ softmax[:SIZE].T / sizes[:, None]
            touched, at = np.unique(own, return_inverse=True)
            push = np.stack([np.bincount(at, back[of, k]) for k in range(SIZE)], axis=1)
            moved[touched] += push ** 2
            vectors[touched] -= RATE * push / np.sqrt(moved[touched])
            turn = mean.T @ error
            turned += turn ** 2
            softmax -= RATE * turn / np.sqrt(turned)


def unlearnt(labels: np.ndarray) -> Toxicity:
    """The model for labels that show only one class: every text scores the share of toxic ones."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    return Toxicity(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))


def excerpt(text: str, most: int) -> str:
    """Up to `most` passages drawn from all parts of a text, one from each of as many equal stretches."""
    words = WORD.findall(text)
    count = -(-len(words) // PASSAGE)
    if count <= most:
        return text
    drawn = np.random.default_rng(len(words)).random(most)
    starts = np.unique(((np.arange(most) + drawn) * count / most).astype(np.int64)) * PASSAGE
    return " ".join(" ".join(words[at: at + PASSAGE]) for at in starts.tolist())


def train(texts: list[str], toxic: list[int], seed: int = 5) -> Toxicity:
    """Fits vectors and softmax on labelled texts, and sets the scale of scores on every fifth, held back from that."""
    labels, back = np.array(toxic, np.int64), np.arange(len(texts)) % 5 == 0
    model = fit_vectors([t for t, b in zip(texts, back) if not b], labels[~back], seed)
    return scaled(model, np.array([model.margin(t) for t, b in zip(texts, back) if b]), labels[back])


def fit_vectors(texts: list[str], labels: np.ndarray, seed: int = 5) -> Toxicity:
    """Vectors and softmax learnt from labelled texts, without a scale for the scores."""
    rng = np.random.default_rng(seed)
    grams, sizes, doc = [], [], []
    for i, text in enumerate(texts):
        if words := WORD.findall(text):
            buckets, owner = subwords(words)
            grams.append(buckets[np.argsort(owner, kind="stable")].astype(np.int32))
            sizes.extend(np.bincount(owner // PASSAGE))
            doc.extend([i] * (len(sizes) - len(doc)))
    if not {0, 1} <= set(labels[doc].tolist()):
        return unlearnt(labels)
    doc, sizes, grams = np.array(doc), np.array(sizes), np.concatenate(grams)
    owner, starts = np.repeat(np.arange(len(doc), dtype=np.int32), sizes), np.concatenate(([0], np.cumsum(sizes)[:-1]))
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    vectors, softmax = rng.normal(0, 0.1, (BUCKETS, SIZE)), rng.normal(0, 0.5, (SIZE + 1, 2))
    target = labels[doc]
    for rounds in (2, 2, 3):
        weight = np.where(target == 1, (target == 0).sum() / max(1, (target == 1).sum()), 1.0).clip(0.2, 20)
        _fit_passages(grams, owner, target, weight, vectors, softmax, rounds, rng)
        margin = np.add.reduceat((vectors @ (softmax[:SIZE, 1] - softmax[:SIZE, 0]))[grams], starts) / sizes
        margin += softmax[SIZE, 1] - softmax[SIZE, 0]
        worst = np.repeat(np.maximum.reduceat(margin, first), np.diff(np.append(first, len(doc))))
        target = ((labels[doc] == 1) & ((margin > 0) | (margin == worst))).astype(np.int64)
    return Toxicity(vectors @ (softmax[:SIZE, 1] - softmax[:SIZE, 0]), float(softmax[SIZE, 1] - softmax[SIZE, 0]), 1, 0)


def scaled(model: Toxicity, margins: np.ndarray, labels: np.ndarray) -> Toxicity:
    """Sets the scale of the model's scores by the margins of labelled texts that it has not learnt from."""
    clean, bad = np.sort(margins[labels == 0]), np.sort(margins[labels == 1])
    if len(clean) and len(bad) and model.pull.any():
        cuts = np.unique(margins)
        missed, false = np.searchsorted(bad, cuts) / len(bad), 1 - np.searchsorted(clean, cuts) / len(clean)
        best = np.flatnonzero(missed + false <= (missed + false).min() + 1e-9)[-1]
        low = cuts[max(best - 1, 0)]
        spread = max(float(np.median(bad) - np.median(clean)), 1e-3)
        model.slope, model.shift = 6 / spread, -6 / spread * float(low + cuts[best]) / 2
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> Toxicity:
    """Trains on at most about TRAIN_TEXTS labelled texts of each class, drawn by a hash of their ids.

    The bounded sample of labels is sent to where the texts are.  Of four fifths of its texts, by another
    hash, passages reach the driver; the others are judged whole where they are, to set the scale.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id IS NOT NULL AND label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    space = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(space))
    sample = known.filter(F.when(F.col("label") == 1, drawn < int(space * min(1, TRAIN_TEXTS / max(1, counts.get(1, 0)))))
                          .otherwise(drawn < int(space * min(1, TRAIN_TEXTS / max(1, counts.get(0, 0))))))
    rows = written(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(F.broadcast(sample), "id"),
                   "labelled-texts").withColumn("back", F.pmod(F.xxhash64(F.lit(12), "id"), F.lit(5)) == 0)
    most = -(-TRAIN_PASSAGES // max(1, rows.filter("NOT back").count()))

    @F.pandas_udf("string")
    def passages_of(texts: pd.Series) -> pd.Series:
        return pd.Series([excerpt(t, most) for t in texts], dtype="object")

    learnt = rows.filter("NOT back").select("id", "label", passages_of("text").alias("text")).orderBy(
        "id", "text", "label").toPandas()
    if not len(learnt):
        return Toxicity(np.zeros(BUCKETS), 0.0, 1.0, -2.0)
    model = fit_vectors(learnt["text"].tolist(), learnt["label"].to_numpy(np.int64))

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return pd.Series([model.margin(t) for t in texts], dtype="float64")

    held = rows.filter("back").select("label", margin("text").alias("margin")).toPandas()
    return scaled(model, held["margin"].to_numpy(np.float64), held["label"].to_numpy(np.int64))


def toxicity_of(text: Column, model: Toxicity) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return score(text)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the probability that it is toxic, learnt from four fifths of the labelled ones.

    held_out marks the documents whose labels training never sees.
    """
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
