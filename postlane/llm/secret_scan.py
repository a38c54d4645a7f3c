"""Secret scan: finds strings that could be credentials, and a random forest drops the false alarms.

Any long run of letters, digits and key characters with a digit in it is a candidate.  The
forest looks at its length, the changes between kinds of characters, how much of it consists
of words that the corpus uses, the path of the text and the neighbouring words.  It learns
from labelled findings; where none are given, clear cases among the candidates serve as such.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import documents, drawn_by_label, text_of, words_of, written

CANDIDATE = r"[A-Za-z0-9+/_=.\-]{16,}"
#: What ends an entry of settings that are written without spaces.
ENTRY_END = "[,;&]"
#: A word of nothing but letters.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[a-z]{4,}+(?![^\x20\x09-\x0D])"
#: Words that name a credential, and that mark made-up ones.
NAMES = r"(?i)token|secret|passw|api.?key|auth|credential|bearer|private"
SAMPLES = r"(?i)example|sample|dummy|test|placeholder|your"
#: A word belongs to the dictionary when so many texts' words are equal to it.
DICTIONARY_USES = 20
#: Labelled findings of each kind that training reads at most (about), drawn by a hash.
TRAIN_FINDINGS = 50_000
TREES, DEPTH = 30, 6
FEATURES = ["length", "changes", "digit_share", "upper_share", "mark_share", "distinct_share", "known_share", "named",
            "assigned", "quoted", "sample_near", "path_length", "path_sample"]


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """A row for every candidate in the whole texts, with what is around it.

    `at` counts the text's words from 0, and `part` the runs of key characters within the word.  Between
    two runs of a word, as in compact JSON, a run belongs to the entry that it stands in, and the run
    before it in the same entry is its name.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col), F.lit("")).alias("path"),
                       text_of(text_col).alias("text")).filter(F.col("text").rlike(CANDIDATE))
    # The one-row generator keeps the optimiser from splitting the text anew for every word.
    rows = rows.select("id", "path", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(CANDIDATE))
    near = lambda i, steps: F.concat_ws(" ", *[F.get("words", i + k) for k in steps])
    found = rows.select("id", "path", F.inline(F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"), near(i, (-3, -2, -1)).alias("before"),
        near(i, (1, 2)).alias("after")))))
    # Split once per word, and each row takes only its own surroundings: words can be whole files.
    found = found.select("id", "path", "at", "before", "after", F.inline(F.array(F.struct(
        F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("runs"), F.split("word", CANDIDATE).alias("gaps")))))

    def run(k: Column) -> Column:
        gap, rest, first, last = F.get("gaps", k), F.get("gaps", k + 1), k == 0, k == F.size("runs") - 1
        name = F.when(gap.rlike(ENTRY_END), "").otherwise(F.get("runs", k - 1))
        return F.struct(
            k.alias("part"), F.get("runs", k).alias("candidate"),
            F.concat(F.when(first, gap).otherwise(F.regexp_replace(gap, f"(?s)\\A.*{ENTRY_END}", "")), F.get("runs", k),
                     F.when(last, rest).otherwise(F.regexp_replace(rest, f"(?s){ENTRY_END}.*", ""))).alias("word"),
            F.when(first, F.col("before")).otherwise(name).alias("before"),
            F.when(last, F.col("after")).otherwise(rest).alias("after"))

    return found.select("id", "path", "at", F.inline(F.transform(F.sequence(F.lit(0), F.size("runs") - 1), run))).filter(
        F.col("candidate").rlike("[0-9]"))


def dictionary_share(docs: DataFrame, text_col: str, found: DataFrame) -> DataFrame:
    """(candidate, known): letters of each candidate that lie in words which the corpus uses."""
    pieces = found.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(
        F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("piece"))
    wanted = pieces.select("piece").distinct()
    # Counted before the join: only the distinct words of each task are shuffled, not the whole texts.
    used = (docs.select(F.explode(F.regexp_extract_all(F.lower(text_of(text_col)), F.lit(PLAIN_WORD), F.lit(0))).alias("piece"))
            .groupBy("piece").count().filter(F.col("count") >= DICTIONARY_USES).join(wanted, "piece", "left_semi"))
    return pieces.join(used, "piece").groupBy("candidate").agg(F.sum(F.char_length("piece")).alias("known"))


def describe(found: DataFrame) -> DataFrame:
    """Adds the features of candidates that have `known`."""
    text = F.col("candidate")
    size = F.char_length(text).cast("double")
    share = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")) / size
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    around = F.concat_ws(" ", "before", "word")
    return found.withColumns({
        "length": size, "changes": F.char_length(kinds) / size, "digit_share": share("[^0-9]+"),
        "upper_share": share("[^A-Z]+"), "mark_share": share("[A-Za-z0-9]+"),
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size,
        "known_share": F.coalesce("known", F.lit(0)) / size, "named": flag(around.rlike(NAMES)),
        "assigned": flag(around.rlike(r"[=:]\s*[\"']?" + CANDIDATE)), "quoted": flag(F.col("word").rlike("[\"'`]")),
        "sample_near": flag(F.concat_ws(" ", around, "after").rlike(SAMPLES)),
        "path_length": F.char_length("path"), "path_sample": flag(F.col("path").rlike(SAMPLES))})


def clear_cases() -> Column:
    """1 for candidates assigned to the name of a credential; 0 for plain numbers, hosts, paths and words; else null."""
    text = F.col("candidate")
    plain = text.rlike(r"\A[0-9.\-/_=+]+\z") | F.col("word").contains("@") | text.rlike(r"\.[a-z]{2,6}\.?\z") | (
        F.col("known_share") > 0.5)
    return F.when(plain, 0.0).when((F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("sample_near") == 0), 1.0)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                 findings: DataFrame | None = None) -> DataFrame:
    """A row per candidate: id, at (place among the text's words), part (place within the word), candidate,
    probability and is_secret.

    `findings` (candidate, secret 0 or 1) are labelled examples.  Without examples of both kinds
    the clear cases decide alone.  Null texts hold no candidates, a null path is empty, rows
    with the same id are scanned each, and other columns are not read.
    """
    found = written(find_candidates(docs, id_col, text_col, path_col), "secret-candidates")
    known = dictionary_share(docs, text_col, found)
    rows = written(describe(found.join(known, "candidate", "left")), "secret-features")
    if findings is None:
        rows = rows.withColumn("label", clear_cases())
    else:
        rows = rows.join(findings.groupBy("candidate").agg(F.max("secret").cast("double").alias("label")), "candidate", "left")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    sample = drawn_by_label(rows.filter("label IS NOT NULL"), "label", TRAIN_FINDINGS, "candidate", "id", "at", "part")
    if sample is None:
        judged = rows.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1)
        judged = forest.fit(sample.select("features", "label")).transform(rows).withColumn(
            "probability", vector_to_array("probability")[1])
    return judged.select(F.col("id").alias(id_col), "at", "part", "candidate", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every possible credential in the documents, by the digest of its text, and whether it is one."""
    return scan_secrets(documents(spark, source_dir)).withColumn("candidate_sha256", F.sha2("candidate", 256)).select(
        "doc_id", "at", "part", "candidate_sha256", "probability", "is_secret")
