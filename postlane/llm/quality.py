"""Quality rules as weak supervision: rules vote or abstain, and EM weighs their votes.

Statistics of each whole text feed simple rules.  A rule votes for keeping a document,
against it, or abstains.  Expectation-maximisation over the counts of vote patterns, of
which there are few however many documents there are, estimates how each rule votes on
good and on bad documents; the posterior probability of being good then decides, in
place of a filter that all rules must pass.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import WORD, documents, text_of, words_of, written

SYMBOL = "[#*$%&|<>]"
#: A word without a letter or digit.
BARE_WORD = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{N}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
WINDOW = 3
#: Low bits of a packed window that hold its place in the text.
PLACE_BITS = 28
ROUNDS = 25
#: Votes added to every count, so that no rule ever becomes certain.
SMOOTHING = 1.0
#: Log-odds that a vote carries at least: rules are taken to be right more often than not.
LEAST_WEIGHT = 0.5


def _step(df: DataFrame, *columns: Column | str, **new: Column) -> DataFrame:
    """Projects through a one-row generator, so that the optimiser can't copy the new
    arrays into the functions that later run over their elements."""
    return df.select(*columns, F.inline(F.array(F.struct(*[c.alias(n) for n, c in new.items()]))))


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated three-word windows of every whole text."""
    rows = _step(docs, F.col(id_col).alias("id"), text=text_of(text_col))
    rows = _step(rows, "id", "text", words=words_of(F.col("text")), lines=F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD)))
    windows = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    word = lambda i: [F.get("words", i + k) for k in range(WINDOW)]
    numbers = F.slice(F.sequence(F.lit(0), windows), 1, windows)
    packed = F.sort_array(F.transform(numbers, lambda i: F.shiftleft(F.xxhash64(*word(i)), PLACE_BITS).bitwiseOR(
        i.cast("long"))))
    # Patterns counted in the whole text cost far less than functions run on each word.
    number = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    rows = _step(
        rows, "id", "words", packed=packed, n_words=F.size("words").cast("long"),
        word_chars=F.char_length("text") - number(r"[\x20\x09-\x0D]"), n_symbols=number(SYMBOL),
        n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_ended_lines=F.size(F.filter("lines", lambda x: x.rlike(r"[.!?][\x20\x09-\x0D]*\z"))).cast("long"),
        n_bare_words=number(BARE_WORD))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_ended_lines", "n_bare_words"]

    # Windows that repeat are neighbours once sorted; the part of the hash that fits beside
    # the place finds them all, and comparing the words themselves drops the odd false one.
    same = lambda a, b: F.shiftrightunsigned(a, PLACE_BITS) == F.shiftrightunsigned(b, PLACE_BITS)
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    beside = lambda array, equal: F.filter(array, lambda x, i: F.coalesce(
        equal(x, F.get(array, i + 1)), F.lit(False)) | F.coalesce(equal(x, F.get(array, i - 1)), F.lit(False)))
    rows = _step(rows, "id", "words", *counts, likely=beside("packed", same))
    rows = _step(rows, "id", *counts, found=F.sort_array(F.transform("likely", lambda x: F.struct(
        F.concat_ws(" ", *word(place(x))).alias("text"), place(x).alias("at")))))
    rows = _step(rows, "id", *counts, starts=F.sort_array(F.transform(
        beside("found", lambda a, b: a["text"] == b["text"]), lambda x: x["at"])))
    covered = F.transform("starts", lambda x, i: F.coalesce(
        F.least(F.get("starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select("id", *counts, F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long")
                       .alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules over the statistics: 1 keeps, -1 rejects, 0 abstains."""
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    symbols, repeats = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    lines, ended = share("n_dup_lines", "n_lines"), share("n_ended_lines", "n_lines")
    dense = F.col("n_symbols") / F.greatest("word_chars", F.lit(1))
    bare, length = share("n_bare_words", "n_words"), share("word_chars", "n_words")
    return {
        "length": _vote(F.col("n_words") >= 100, F.col("n_words") < 20),
        "symbols": _vote(symbols < 0.02, symbols > 0.2),
        "symbol_share": _vote(dense < 0.005, dense > 0.05),
        "repeated_lines": _vote((lines == 0) & (F.col("n_lines") > 1), lines > 0.3),
        "repeated_words": _vote(repeats < 0.1, repeats > 0.3),
        "sentence_ends": _vote(ended > 0.6, ended < 0.2),
        "bare_words": _vote(bare < 0.02, bare > 0.15),
        "word_length": _vote((length >= 3) & (length <= 10), (length < 2.5) | (length > 14)),
    }


def fit_votes(patterns: DataFrame, rules: list[str]) -> Column:
    """EM over vote patterns and their counts; gives the log-odds of a document being good.

    Starts from the majority of the votes.  Each round is one small aggregation: a row per
    rule and vote, with the documents that cast it, weighed by how good and how bad they seem.
    """
    odds = sum((F.col(r) for r in rules), F.lit(0.5))
    ballots = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in rules]))
    patterns = patterns.coalesce(1)  # at most one row per combination of votes: no round needs a shuffle
    for _ in range(ROUNDS):
        good = F.col("rows") / (1 + F.exp(-odds))
        sums = patterns.select("rows", good.alias("good"), ballots.alias("ballot")).groupBy("ballot").agg(
            F.sum("good").alias("good"), F.sum(F.col("rows") - F.col("good")).alias("bad"))
        found = {tuple(r["ballot"]): (r["good"], r["bad"]) for r in sums.collect()}
        n = {(r, v): found.get((r, v), (0.0, 0.0)) for r in rules for v in (-1, 0, 1)}
        every = [sum(n[rules[0], v][k] for v in (-1, 0, 1)) for k in (0, 1)]
        ratio = lambda pair, least: log((pair[0] + least) / (pair[1] + least))
        odds = F.lit(ratio(every, SMOOTHING))
        for r in rules:
            weight = {v: ratio(n[r, v], SMOOTHING) - ratio(every, 3 * SMOOTHING) for v in (-1, 0, 1)}
            odds = odds + (F.when(F.col(r) == 1, max(weight[1], LEAST_WEIGHT))
                           .when(F.col(r) == -1, min(weight[-1], -LEAST_WEIGHT)).otherwise(weight[0]))
    return odds


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, votes' posterior probability and verdict for every document.

    base_failed marks texts of under 50 words, or of which over half the words lie in repeated
    windows; these are never kept.  Null texts count as empty.  Repeated rows are judged alike.
    Other columns of `docs` are not read.  An empty table gives an empty result.
    """
    rules = votes()
    rows = written(text_statistics(docs, id_col, text_col), "text-statistics")
    voted = rows.withColumns({f"vote_{k}": v for k, v in rules.items()})
    names = [f"vote_{k}" for k in rules]
    patterns = written(voted.groupBy(*names).agg(F.count("*").alias("rows")), "vote-patterns")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-fit_votes(patterns, names))))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its text statistics, whether it fails the basic limits, and whether it is kept."""
    return judge_quality(documents(spark, source_dir))
