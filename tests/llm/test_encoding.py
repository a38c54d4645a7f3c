"""BPE, Elias-Fano levels, language-model scores and web archives."""

import base64
import hashlib
import io
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlane.llm import bpe, ngram_scores, warc
from postlane.llm.bpe import BytePairs, read_vocabulary, tokenize
from postlane.llm.elias_fano import EliasFano

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_tokens_equal_the_library(spark, docs, no_docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), read_vocabulary(path)
    odd = ["a<|endoftext|>b <|endoftext|>", "\x85\x1c\u2003 a\u00a0b", "\U0001f600\u200d\u0301 it's we'LL", "1234567890" * 9]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    found = tokenize(docs.select("doc_id", "text").union(more), vocabulary).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded_text == library.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert tokenize(no_docs, vocabulary).count() == 0


def test_words_of_any_length():
    """Long words equal the library's, also one that a merge of all its neighbours in turn would take hours for."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pairs = Tokenizer.from_file(path), BytePairs(read_vocabulary(path))
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list(letters), size)) for letters, size in (
        ("ab", 250), ("etaoinshr", 5000), ("aé\u4e2d", 3000), ("-=", 999), ("etaoinshrdlucmf", 1_000_000))]
    for word in [*words, "a" * 4097]:
        ids = np.frombuffer(pairs.encode([word])[0], "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids
    for size in range(1, 60):
        word = words[1][size * 7: size * 8].encode()
        assert pairs.merged_by_heap(word) == pairs.merged(word)


def test_forgotten_pairs_are_verified_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pairs = Tokenizer.from_file(path), BytePairs(read_vocabulary(path))
    for text in ["unhappily misremembered", "zxqj counterrevolutionaries", "unhappily zxqjv misremembered"] * 2:
        pairs.known = {t: pairs.known[t] for t in pairs.specials}
        assert np.frombuffer(pairs.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("universe", [1 << 64, 1 << 32, 5000, 800])
def test_elias_fano(universe):
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(0, universe, 700, dtype=np.uint64, endpoint=False))
    sequence = EliasFano.of(values, universe)
    assert (sequence[np.arange(700)] == values).all()
    assert all((a == b).all() for a, b in zip(sequence.neighbours(np.arange(699)), (values[:-1], values[1:])))
    wanted = np.concatenate((values, rng.integers(0, universe, 500, dtype=np.uint64)))
    found = sequence.find(wanted)
    assert ((found >= 0) == np.isin(wanted, values)).all() and (values[found[found >= 0]] == wanted[found >= 0]).all()


def test_packed_keys():
    for keys in ([], [0], [5, 6, 1 << 40, (1 << 64) - 1]):
        keys = np.array(keys, np.uint64)
        assert (ngram_scores.unpack_keys(ngram_scores.pack_keys(keys)) == keys).all()


def test_scores(docs, rows, no_docs):
    """Base scores exactly; the model within the rounding of its probabilities."""
    words = [[*WORD.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)})), "\n"] for r in rows]
    train = [w for w, r in zip(words, rows) if r[0] is not None and r[0] % 3]
    single, pairs = Counter(x for w in train for x in w), Counter(p for w in train for p in zip(["\n", *w], w))
    triples = Counter(t for w in train for t in zip(["\n", *w], w, w[1:]))
    total = sum(single.values())
    base = lambda x: (single[x] + 0.5) / (total + 0.5 * (len(single) + 1))
    after = lambda a, b: (pairs[a, b] + ngram_scores.PRIOR * base(b)) / (single[a] + ngram_scores.PRIOR)
    model = lambda a, b, c: (triples[a, b, c] + ngram_scores.PRIOR * after(b, c)) / (pairs[a, b] + ngram_scores.PRIOR)
    frame = docs.select("doc_id", ngram_scores.tokens(docs["text"]).alias("tokens"))
    trie, numbered = ngram_scores.train(frame, F.coalesce(F.expr("doc_id % 3 != 0"), F.lit(False)))
    found = sorted(ngram_scores.score_texts(numbered, trie).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert trie.total == total and len(found) == len(rows)
    for r, w in zip(found, [w for _, w in sorted(zip(rows, words), key=lambda x: (x[0][0] is None, x[0][0]))]):
        assert (r.n_tokens, r.n_known) == (len(w), sum(x in single for x in w))
        assert r.base_score == pytest.approx(sum(math.log10(base(x)) for x in w))
        assert r.score == pytest.approx(math.log10(after("\n", w[0])) + sum(
            math.log10(model(*t)) for t in zip(["\n", *w], w, w[1:])), rel=0.03, abs=0.1)
    none = no_docs.select("doc_id", ngram_scores.tokens(no_docs["text"]).alias("tokens"))
    assert ngram_scores.score_texts(ngram_scores.number_words(none, trie), trie).count() == 0


def test_scores_depend_on_two_words_before(spark):
    texts = ["red stone falls", "blue stone floats"] * 50 + ["red stone floats"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame = frame.select("doc_id", ngram_scores.tokens(frame["text"]).alias("tokens"))
    trie, numbered = ngram_scores.train(frame, F.expr("doc_id < 100"))
    found = ngram_scores.score_texts(numbered, trie).collect()
    score = {texts[r.doc_id]: r.score for r in found}
    assert score["red stone falls"] > score["red stone floats"] + 0.3


def test_archives_round_trip(spark, rows):
    pages = [(r[0], f"http://x.test/{r[0]}" if r[0] and r[0] % 2 else None, r[1]) for r in rows]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(frame)
    with open(archives.first().path.removeprefix("file:"), "rb") as file:
        assert next(warc.read_archive(file)).startswith(b"WARC/1.1\r\n")
    found = warc.read_archives(archives).collect()
    last = {}
    for i, _, html in pages:
        if i is not None:
            last[html or ""] = max(i, last.get(html or "", i))
    assert len(found) == len(pages)
    html = {i: (u, h) for i, u, h in pages}
    for r in found:
        url, text = html[r.page_id]
        data, refers = (text or "").encode(), None if r.page_id in (None, last[text or ""]) else last[text or ""]
        assert (r.url, r.payload_bytes, r.refers_to) == (url, len(data), refers)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.payload) == (("response", data) if refers is None else ("revisit", None))
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0


def test_a_task_fills_several_archives(spark):
    pages = spark.range(60).coalesce(1).selectExpr("id page_id", "'http://x.test/' url", "repeat(id, 50) html")
    archives = warc.write_archives(pages, archive_bytes=5000)
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == 60
    assert sorted(r.page_id for r in warc.read_archives(archives).collect()) == list(range(60))


def test_damaged_archives_are_refused():
    records = [warc.record(i, None, b"<p>page %d</p>" % i * 50, None, "2024-01-01T00:00:00Z") for i in range(60)]
    out = io.BytesIO()
    assert warc.write_archive(iter(records), out) == 60
    assert out.getvalue()[:4] == warc.DICTIONARY_FRAME.to_bytes(4, "little")
    assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == records
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))
    with pytest.raises(ValueError):
        warc.parse_record(records[0].replace(b"page 0", b"page X", 1))
    with pytest.raises(ValueError):
        warc.parse_record(records[0][:-6])


def by_hand(kind: str, block: bytes, *fields: str) -> bytes:
    """A made-up record as another program might write it."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", "warc-record-id:<urn:uuid:1>", "WARC-Date: 2024-01-01T00:00:00Z",
             *fields, f"Content-length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark, tmp_path):
    page, http = b"<p>hello</p>", "Content-Type: application/http; msgtype=response"
    records = [
        by_hand("warcinfo", b"software: crawler\r\n", "Content-Type: application/warc-fields"),
        by_hand("request", b"GET / HTTP/1.1\r\nHost: x.test\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        by_hand("response", b"HTTP/1.1 200 OK\r\nserver:x\r\n\r\n" + page, http, "WARC-Target-URI: http://x.test/"),
        by_hand("response", b"HTTP/1.1 200 OK\r\nCONTENT-LENGTH: 99\r\n\r\n" + page, http, "WARC-Truncated: length"),
        by_hand("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, http, "WARC-Payload-Digest: md5:abc"),
        by_hand("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", http),
        by_hand("metadata", b"fetchTimeMs: 12\r\n", "Content-Type: application/warc-fields"),
    ]
    words = zstandard.train_dictionary(2000, [b"%d: WARC-Type: response %d" % (i, i * i) for i in range(2000)])
    packed, packer = zstandard.compress(words.as_bytes()), zstandard.ZstdCompressor(dict_data=words)
    skipped = (0x184D2A50).to_bytes(4, "little") + (3).to_bytes(4, "little") + b"abc"
    path = tmp_path / "other.warc.zst"
    path.write_bytes(warc.DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
                     + skipped.join(map(packer.compress, records)))
    found = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r.record_type for r in found] == ["warcinfo", "request", "response", "response", "response", "revisit", "metadata"]
    assert [r.payload for r in found] == [b"software: crawler\r\n", b"", page, page, page, None, b"fetchTimeMs: 12\r\n"]
    assert [r.payload_bytes for r in found] == [19, 0, 12, 12, 12, None, 17]
    assert found[2].payload_digest == base64.b32encode(hashlib.sha1(page).digest()).decode()
    assert (found[2].url, found[4].payload_digest, found[5].payload_digest) == ("http://x.test/", "md5:abc", None)
    with pytest.raises(ValueError):
        warc.parse_record(records[3].replace(b"WARC-Truncated", b"WARC-Other"))
