"""URL filter: rules for hosts and paths, and boosted trees for the URLs that no rule covers.

The URLs that a rule settles are the labelled examples.  Gradient-boosted trees learn from
their shape (length, depth, digits, entropy, parameters) and from how often URLs with the
same host suffix are blocked, and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import drawn_by_label, with_group_value, written

#: Host and start of the path, with the verdict; a rule covers subdomains too.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
#: Blocked and allowed URLs that training reads at most (about) of each, drawn by a hash.
TRAIN_URLS = 50_000
TREES, DEPTH = 20, 4
#: URLs that a suffix seems to have had before any was counted, at the average share of blocked ones.
PRIOR_URLS = 10.0
FEATURES = ["length", "host_length", "host_labels", "host_hyphens", "depth", "path_length", "digit_ratio", "entropy",
            "parameters", "query_length", "suffix_blocked", "suffix_urls"]


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the URL, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def shape(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical features of a URL; `url` and the others are columns, not expressions."""
    count = lambda text, letters: F.char_length(text) - F.char_length(F.translate(text, letters, ""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    size = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size
    return {
        "length": F.char_length(url), "host_length": F.char_length(host), "host_labels": count(host, ".") + 1,
        "host_hyphens": count(host, "-"), "depth": count(path, "/"), "path_length": F.char_length(path),
        "digit_ratio": count(url, "0123456789") / size,
        "entropy": F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c))),
        "parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1), "query_length": F.char_length(query),
        "suffix": F.substring_index(host, ".", -1),
    }


def fit_trees(rows: DataFrame) -> GBTClassificationModel | None:
    """Learns `blocked` from a bounded draw of the labelled rows; None without examples of both kinds."""
    drawn = drawn_by_label(rows, "blocked", TRAIN_URLS, "url", "id")
    if drawn is None:
        return None
    return GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        drawn.select("features", "blocked"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: dict[str, str] | None = None) -> DataFrame:
    """Host, path, covering rule and verdict (allow or block) for every row.

    A null URL, or one without `://`, has an empty host and path; no rule covers it and the trees
    judge it as an empty one.  Repeated rows are judged alike.  Where the rules settle no URL
    or settle all alike, that verdict (or allow) holds for the rest.  Other columns are not read.
    An empty table gives an empty result.
    """
    rules = RULES if rules is None else rules
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    rows = (rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdict)
            .withColumns(shape(F.col("url"), F.col("host"), F.col("path")))
            .withColumn("blocked", (F.col("ruled") == "block").cast("double")))
    rows = written(rows, "url-features")
    average = F.lit(rows.agg(F.avg("blocked")).first()[0] or 0.0)
    suffixes = written(rows.groupBy("suffix").agg(F.struct(
        F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("blocked"), F.count("blocked").alias("urls")).alias("seen"),
        F.count("*").alias("rows")), "url-suffixes")
    rows = with_group_value(rows, suffixes, "suffix", "seen", F.xxhash64("url", "id")).withColumns({
        "suffix_urls": F.log1p("seen.urls"),
        "suffix_blocked": (F.col("seen.blocked") + average * PRIOR_URLS) / (F.col("seen.urls") + PRIOR_URLS)})
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    trees = fit_trees(rows.filter("blocked IS NOT NULL"))
    judged = trees.transform(rows) if trees else rows.withColumn("prediction", average)
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("prediction") >= 0.5, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl should allow or block each page's URL, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
