"""Mixing, quality rules, URL filter, secrets and toxicity."""

import math
import random
import re
from collections import Counter

import pytest

from postlane.llm import mixing, secret_scan, toxicity, url_filter
from postlane.llm.quality import judge_quality
from postlane.llm.secret_scan import scan_secrets
from postlane.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_targets(sizes):
    """Shares out 1.5 times the total by weight, round after round, until no source is over twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        for s in over or list(open_):
            target[s] = 2 * sizes[s] if over else share[s]
            left -= target[s]
            open_.discard(s)
    return target


@pytest.mark.parametrize("shard_words, shards", [(1 << 23, 1), (1000, 64)])
def test_mix_reaches_its_targets(spark, monkeypatch, shard_words, shards):
    """More text goes into more shards, and the targets hold for any number of them."""
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    rnd = random.Random(1)
    rows = [(i, "word " * rnd.randrange(1, 40), rnd.choice(["big"] * 6 + ["é", "small", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += text.count("word")
    assert mixing.plan_mix(docs).shards == shards
    mixed = Counter((r.doc_id, r.source) for r in mixing.mixed_documents(docs).collect())
    taken = Counter()
    for (i, source), copies in mixed.items():
        assert copies <= 2
        taken[source] += copies * rows[i][1].count("word")
    for source, target in brute_targets(sizes).items():
        assert abs(taken[source] - target) <= 40
    assert mixed == Counter((r.doc_id, r.source) for r in mixing.mixed_documents(docs.repartition(3)).collect())


def test_mix_of_odd_rows(docs, no_docs, rows):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixing.mixed_documents(no_docs).count() == 0


def test_text_statistics(docs, rows, no_docs):
    def expected(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            repeated += line in seen
            seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)

    found = judge_quality(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == \
        Counter((r[0], *expected(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
               for r in found)
    assert judge_quality(no_docs).count() == 0


def test_votes_separate_junk_from_prose(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(3, 8)))
    prose = ["\n".join(" ".join(word() for _ in range(30)) + "." for _ in range(5)) for _ in range(80)]
    junk = [" ".join(word() + rnd.choice(["%%%", "$$$", "###"]) for _ in range(150)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    assert {r.doc_id for r in judge_quality(docs).collect() if r.kept} == set(range(80))


def test_url_rules_and_trees(spark):
    urls = {"http://www.Example.ORG/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "https://a.org/x?y=/z#q": ("a.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, None),
            "http://forg/": ("forg", "/", None, None), "x://b.com/de/?u=://c/": ("b.com", "/de/", "com/de/", "block"),
            "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
            "http://example.org/en/12?": ("example.org", "/en/12", "example.org/en/1", "block")}
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).orderBy("page_id").collect()
    for r, (host, path, rule, verdict) in zip(found, urls.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_trees_learn_the_shape(spark):
    rnd = random.Random(2)
    # Made-up URLs: long ones full of digits are blocked.
    bad = lambda: f"/{rnd.randrange(10 ** 12, 10 ** 13)}-{rnd.randrange(10 ** 9)}?a={rnd.randrange(999)}&b=1"
    good = lambda: "/" + rnd.choice(["news", "about", "team"]) + "/" + rnd.choice(["us", "old", "new"])
    urls = [(i, f"http://{'bad' if i % 2 else 'good'}.test{bad() if i % 2 else good()}") for i in range(300)]
    urls += [(1000 + i, f"http://site{i}.test{bad() if i % 2 else good()}") for i in range(60)]
    rules = {"bad.test/": "block", "good.test/": "allow"}
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules=rules).filter("page_id >= 1000")
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found.collect()) >= 57


def test_secrets(spark, docs):
    rnd = random.Random(3)
    key = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(40))
    # Made-up keys and numbers.
    rows = [(i, f"some words token = \"{key()}\" and more" if i % 2 else f"call {rnd.randrange(10 ** 17, 10 ** 18)} now", "src")
            for i in range(80)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.is_secret) for r in found} == {(i, i % 2 == 1) for i in range(80)}
    assert scan_secrets(docs).filter("is_secret").count() == 0


def test_secrets_in_words_of_several_runs(spark):
    rnd = random.Random(9)
    # Made-up keys and numbers in compact JSON.
    key, number = (lambda: f"{rnd.getrandbits(96):024x}7"), (lambda: str(rnd.randrange(10 ** 17, 10 ** 18)))
    rows, expected = [], set()
    for i in range(40):
        a, b, c = key(), key(), number()
        rows.append((i, f'set {{"aws_secret_access_key":"{a}"}} or {{"token":"{b}","port":"{c}"}}', "src"))
        expected |= {(i, 1, 1, a, True), (i, 3, 0, b, True), (i, 3, 1, c, False)}
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.at, r.part, r.candidate, r.is_secret) for r in found} == expected and len(found) == 120


def test_rare_labels_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAIN_FINDINGS", 50)
    monkeypatch.setattr(url_filter, "TRAIN_URLS", 50)
    rnd = random.Random(12)
    # Made-up keys, numbers and URLs.
    rows = [(i, f"token = \"{rnd.getrandbits(160):040x}7\"" if i < 8 else f"call {rnd.randrange(10 ** 17, 10 ** 18)} now", "src")
            for i in range(4000)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.filter("is_secret").collect()} == set(range(8))
    path = lambda bad: f"/{rnd.randrange(10 ** 12, 10 ** 13)}?a=1&b={rnd.randrange(10 ** 9)}" if bad else "/news/old"
    urls = [(i, f"http://{'bad' if i < 8 else 'good'}.test{path(i < 8)}") for i in range(4000)]
    urls += [(5000 + i, f"http://site{i}.test{path(i % 2)}") for i in range(20)]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules={"bad.test/": "block", "good.test/": "allow"})
    assert {r.page_id for r in found.filter("page_id >= 5000 AND verdict = 'block'").collect()} == set(range(5001, 5020, 2))


def test_toxicity_finds_unseen_spellings(spark, docs, no_docs):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randrange(2, 8)))
    # "zwark" stands for an insult; its endings are made up.
    insult = lambda ends: "zwark" + rnd.choice(ends)
    text = lambda ends: " ".join([*(word() for _ in range(rnd.randrange(20, 60))), *([insult(ends), insult(ends)] if ends else []),
                                  *(word() for _ in range(10))])
    texts = [text(["er", "ing", "o", "y", ""] if i % 2 else None) for i in range(1500)]
    model = toxicity.train(texts, [i % 2 for i in range(1500)])
    fresh = [text(["est", "ish", "ed"] if i % 2 else None) for i in range(100)]
    assert sum((model.score(t) >= 0.5) == (i % 2 == 1) for i, t in enumerate(fresh)) >= 90
    scores = docs.select(toxicity.toxicity_of(docs["text"], model).alias("score")).collect()
    assert all(0 <= r.score <= 1 and not math.isnan(r.score) for r in scores)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert no_docs.select(toxicity.toxicity_of(no_docs["text"], toxicity.fit_toxicity(no_docs, labels))).count() == 0


def test_toxicity_learns_from_long_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAIN_PASSAGES", 20_000)
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randrange(2, 8)))
    # "zwark" stands for an insult.  All texts have over 40,000 characters.
    texts = [" ".join("zwarker" if i % 2 and rnd.random() < 0.05 else word() for _ in range(9000)) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int"))
    assert min(map(len, texts)) > 40_000
    assert sum((model.score(t) >= 0.5) == (i % 2 == 1) for i, t in enumerate(texts[80:])) >= 19
