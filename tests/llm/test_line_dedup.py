import hashlib
from collections import Counter

import numpy as np
import pytest

from postlane.llm import line_dedup
from postlane.llm.perfect_hash import PerfectHash

SPACES = " \t\n\x0b\x0c\r"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(texts, least, min_chars):
    keys = [[lowered(line.strip(SPACES)) for line in (t or "").split("\n")] for t in texts]
    uses = Counter(k for lines in keys for k in set(lines))
    for text, lines in zip(texts, keys):
        drop = [len(k) >= min_chars and uses[k] >= least for k in lines]
        kept = "\n".join(line for line, d in zip((text or "").split("\n"), drop) if not d)
        yield kept, len(lines), sum(drop)


@pytest.fixture(scope="module")
def lined(spark, texts):
    """Invented documents that share some lines, in varied writing."""
    shared = ["All rights reserved.", "Élan", "x", "", "two\x0bwords"]
    made = [*texts]
    for i in range(40):
        made.append("\n".join([f"own line {i}", "  ALL rights reserved.\r" if i % 2 else shared[0], *shared[1:1 + i % 5], "own", "x"]))
    return made, spark.createDataFrame([(i, t, "s", "clash") for i, t in enumerate(made)],
                                       "doc_id long, text string, source string, n_lines string").repartition(7)


@pytest.mark.parametrize("least, min_chars, shard, step", [(10, 1, 1 << 20, 1 << 20), (2, 1, 3, 5), (10, 4, 3, 1), (1, 1, 1 << 20, 50)])
def test_equals_counting_in_python(lined, monkeypatch, least, min_chars, shard, step):
    monkeypatch.setattr(line_dedup, "SHARD", shard)
    monkeypatch.setattr(line_dedup, "STEP", step)
    texts, docs = lined
    found = line_dedup.drop_shared_lines(docs, least=least, min_chars=min_chars, carry=("source",))
    assert found.columns == ["doc_id", "source", "text", "n_lines", "n_dropped"]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()}
    assert got == dict(enumerate(expected(texts, least, min_chars)))


def test_empty_table(no_docs):
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_digests_of_the_documents_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {r["doc_id"]: (n, dropped, hashlib.sha256(kept.encode()).hexdigest())
            for r, (kept, n, dropped) in zip(rows, expected([r["text"] for r in rows], 10, 1))}
    got = line_dedup.documents_without_shared_lines(spark, sf_dir)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert any(dropped for _, dropped, _ in want.values())


def test_perfect_hash_fills_every_slot_once():
    keys = np.random.default_rng(6).integers(0, 1 << 63, (20_000, 2)).astype(np.uint64)
    keys[:50, 0] = keys[0, 0]  # halves of keys may repeat
    for n in (0, 1, 2, 1000, len(keys)):
        perfect = PerfectHash.of(keys[:n])
        assert sorted(perfect.slots(keys[:n]).tolist()) == list(range(n))
        assert ((perfect.slots(keys) >= -1) & (perfect.slots(keys) < max(n, 1))).all()
    assert perfect.bits.nbytes * 8 < 5 * len(keys)
