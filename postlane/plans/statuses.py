"""Jobs over the landed status feed: filters, record shaping and ingest counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlane.functions.payloads import encode_post
from postlane.functions.text import epoch_millis, escape_apostrophes, message_key, millis_to_date
from postlane.operators import filters
from postlane.operators.records import flatten_statuses as _flatten
from postlane.operators.upsert import latest_per_key
from postlane.session import run_dir
from postlane.sources.tables import active_boxes, active_terms, read_table

# The box the single-box filter reports on.
REPORT_BOX = "europe_west"


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# under their table names.  Each *_SQL text returns the rows of the job of the
# same name; the tests run it and compare.

# Active tracked terms, normalised: blanks trimmed, lower case, one leading # or @ dropped.
ACTIVE_TERMS_SQL = """
    SELECT DISTINCT regexp_replace(lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')), '^[#@]', '') AS term
    FROM track_terms
    WHERE active AND term IS NOT NULL
      AND regexp_replace(lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')), '^[#@]', '') <> ''
"""

# Point-in-box and place-box overlap, both null-safe; wrap-around when west > east.
BOX_MATCH_SQL = """
    CASE
      WHEN b.south > b.north THEN NULL
      WHEN s.geo IS NOT NULL THEN
        CASE WHEN s.geo.lat BETWEEN b.south AND b.north
              AND (CASE WHEN b.west <= b.east THEN s.geo.lon BETWEEN b.west AND b.east
                        ELSE s.geo.lon >= b.west OR s.geo.lon <= b.east END)
             THEN 'point' END
      WHEN s.place IS NOT NULL AND s.place.box.south <= b.north AND s.place.box.north >= b.south
        AND (CASE WHEN s.place.box.west <= s.place.box.east THEN
                   (CASE WHEN b.west <= b.east THEN s.place.box.west <= b.east AND b.west <= s.place.box.east
                         ELSE s.place.box.east >= b.west OR s.place.box.west <= b.east END)
                  ELSE (CASE WHEN b.west <= b.east THEN b.east >= s.place.box.west OR b.west <= s.place.box.east
                             ELSE TRUE END) END)
        THEN 'place'
    END
"""

TEXT_TOKENS_SQL = "regexp_split_to_array(lower(s.text), '[^\\p{L}\\p{N}_]+')"

FILTER_TRACKED_TERMS_SQL = f"""
    SELECT s.id, s.received_at, s.text,
           list_sort(list_distinct(list_intersect({TEXT_TOKENS_SQL}, (SELECT list(term) FROM ({ACTIVE_TERMS_SQL}))))) AS terms
    FROM statuses s
    WHERE len(list_intersect({TEXT_TOKENS_SQL}, (SELECT list(term) FROM ({ACTIVE_TERMS_SQL})))) > 0
"""

FILTER_IN_BOX_SQL = f"""
    SELECT * FROM (
      SELECT s.id, s.received_at, {BOX_MATCH_SQL} AS via
      FROM statuses s, (SELECT * FROM geo_boxes WHERE name = 'europe_west') b
    ) WHERE via IS NOT NULL
"""

FILTER_TERMS_OR_BOX_SQL = f"""
    SELECT * FROM (
      SELECT s.id, s.received_at,
             coalesce(len(list_intersect({TEXT_TOKENS_SQL}, (SELECT list(term) FROM ({ACTIVE_TERMS_SQL})))) > 0, FALSE) AS by_term,
             EXISTS (SELECT 1 FROM geo_boxes b WHERE b.active AND ({BOX_MATCH_SQL}) IS NOT NULL) AS by_box
      FROM statuses s
    ) WHERE by_term OR by_box
"""

TERM_MATCH_COUNTS_SQL = f"""
    WITH terms AS ({ACTIVE_TERMS_SQL}),
    hits AS (
      SELECT s.id, unnest(list_distinct(list_intersect({TEXT_TOKENS_SQL}, (SELECT list(term) FROM terms)))) AS term
      FROM statuses s
    )
    SELECT t.term, CAST(count(h.id) AS BIGINT) AS deliveries, CAST(count(DISTINCT h.id) AS BIGINT) AS statuses
    FROM terms t LEFT JOIN hits h ON h.term = t.term
    GROUP BY t.term
"""

BOX_MATCH_COUNTS_SQL = f"""
    SELECT b.box_id, b.name,
           CAST(count(CASE WHEN ({BOX_MATCH_SQL}) IS NOT NULL THEN 1 END) AS BIGINT) AS deliveries,
           CAST(count(DISTINCT CASE WHEN ({BOX_MATCH_SQL}) IS NOT NULL THEN s.id END) AS BIGINT) AS statuses
    FROM geo_boxes b, statuses s
    WHERE b.active
    GROUP BY b.box_id, b.name
"""

INGEST_FUNNEL_COUNTS_SQL = f"""
    WITH flagged AS ({FILTER_TERMS_OR_BOX_SQL.replace("SELECT s.id, s.received_at,", "SELECT s.id, s.received_at, s.place IS NULL AS no_place,")}),
    all_rows AS (SELECT count(*) AS n FROM statuses)
    SELECT CAST((SELECT n FROM all_rows) AS BIGINT) AS received,
           CAST(count(*) AS BIGINT) AS matched,
           CAST(count(*) FILTER (WHERE no_place) AS BIGINT) AS missing_place,
           CAST(count(*) FILTER (WHERE NOT no_place) AS BIGINT) AS published,
           CAST(count(DISTINCT id) FILTER (WHERE NOT no_place) AS BIGINT) AS published_statuses
    FROM flagged
"""

FLATTEN_STATUSES_SQL = """
    SELECT id AS tweetId, epoch_us(created_at) // 1000 AS createdAt, "user".id AS userId,
           "user".name AS tweetUserName, place.country AS countryName, "user".friends_count AS friendsCount
    FROM statuses
"""

ESCAPE_USER_NAMES_SQL = """
    SELECT id, "user".name AS name, replace("user".name, '''', '''''') AS escaped FROM statuses
"""

CREATED_EPOCH_MILLIS_SQL = """
    SELECT id, created_at, epoch_us(created_at) // 1000 AS created_ms FROM statuses
"""

PLACE_ACCEPT_REJECT_SQL = """
    SELECT id, received_at, place IS NOT NULL AS accepted,
           CASE WHEN place IS NULL THEN 'missing_place' END AS reason
    FROM statuses
"""

DELIVERY_DELAY_BY_DAY_SQL = """
    SELECT CAST(received_at AS DATE) AS received_day, count(*) AS deliveries,
           quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, quantile_disc(ms, 0.99) AS p99_ms,
           max(ms) AS max_ms
    FROM (SELECT received_at, CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000) AS BIGINT) AS ms
          FROM statuses)
    GROUP BY 1
"""

# Percentiles of the delay report.
DELAY_PERCENTS = (50, 95, 99)
# Delays of one minute are looked at together before the exact one is sought.
DELAY_STEP_MS = 60_000


def _statuses(spark, source_dir):
    return read_table(spark, source_dir, "statuses")


def _terms(spark, source_dir):
    return active_terms(read_table(spark, source_dir, "track_terms"))


def _boxes(spark, source_dir, name=None):
    return active_boxes(read_table(spark, source_dir, "geo_boxes"), name)


def filter_tracked_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses whose text holds an active tracked term as a whole word.

    Columns: id, received_at, text, terms (distinct normalised terms found).
    """
    terms = _terms(spark, source_dir)
    st = _statuses(spark, source_dir)
    return (st.select("id", "received_at", "text",
                      filters.matched_terms(F.col("text"), terms).alias("terms"))
            .where(F.size("terms") > 0))


def filter_in_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses located in the europe_west box: id, received_at, via."""
    (box,) = _boxes(spark, source_dir, REPORT_BOX)
    return filters.filter_in_box(_statuses(spark, source_dir), box)


def filter_terms_or_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses matching any active term or lying in any active box, once each."""
    flagged = filters.filter_terms_or_box(_statuses(spark, source_dir), _terms(spark, source_dir),
                                          _boxes(spark, source_dir))
    return flagged.select("id", "received_at", "by_term", "by_box")


def flatten_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each status as the six-field post record carried on the topic."""
    return _flatten(_statuses(spark, source_dir))


def place_accept_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept statuses with a place, reject the rest with reason 'missing_place'.

    The rejects are also written as a table (under the run's state folder),
    so the ingest never fails on a status without a place.
    """
    decided = filters.place_decision(_statuses(spark, source_dir))
    out = run_dir(spark, "place-rejects")
    decided.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejects")
    return decided.select("id", "received_at", "accepted", "reason")


def term_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised active term: matching deliveries and distinct statuses."""
    terms = _terms(spark, source_dir)
    hits = (_statuses(spark, source_dir)
            .select("id", F.explode(filters.matched_terms(F.col("text"), terms)).alias("term")))
    # Every configured term gets a row, matched or not.
    zero = spark.createDataFrame([(t, None) for t in terms], "term string, id bigint")
    return (hits.select("term", "id").unionByName(zero)
            .groupBy("term")
            .agg(F.count("id").alias("deliveries"), F.count_distinct("id").alias("statuses")))


def box_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active box: matching deliveries and distinct statuses."""
    boxes = _boxes(spark, source_dir)
    hits = (_statuses(spark, source_dir)
            .select("id", F.explode(filters.matched_boxes(F.col("geo"), F.col("place"), boxes)).alias("box_id")))
    named = read_table(spark, source_dir, "geo_boxes").where("active").select("box_id", "name")
    return (hits.unionByName(named, allowMissingColumns=True).groupBy("box_id")
            .agg(F.max("name").alias("name"), F.count("id").alias("deliveries"), F.count_distinct("id").alias("statuses")))


def ingest_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: received, matched, missing_place, published, published_statuses."""
    flagged = filters.term_or_box_flags(_statuses(spark, source_dir), _terms(spark, source_dir),
                                        _boxes(spark, source_dir))
    matched = F.col("by_term") | F.col("by_box")
    published = matched & F.col("place").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & F.col("place").isNull()).alias("missing_place"),
        F.count_if(published).alias("published"),
        F.count_distinct(F.when(published, F.col("id"))).alias("published_statuses"),
    )


def dedupe_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per status id: its most recently received delivery, unchanged."""
    st = _statuses(spark, source_dir)
    ordered = st.withColumn("_order", F.col("received_at"))
    return latest_per_key(ordered, ["id"]).select(*st.columns)


def delivery_delay_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC landing day: deliveries, and the median, 95th, 99th percentile and greatest delay in ms.

    Each percentile is a delay that occurs: the smallest that so many percent of the day's
    deliveries don't exceed.  A first pass over minutes finds the minute that holds it, and
    only that minute's delays are then put in order, so no task sorts a whole day.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    delays = (_statuses(spark, source_dir)
              .select(millis_to_date(epoch_millis(F.col("received_at"))).alias("received_day"),
                      ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("bigint").alias("ms"))
              .groupBy("received_day", "ms").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("minute", F.floor(F.col("ms") / DELAY_STEP_MS)))
    day = Window.partitionBy("received_day")
    minutes = (delays.groupBy("received_day", "minute").agg(F.sum("rows").alias("in_minute"), F.max("ms").alias("max_ms"))
               .withColumns({"upto": F.sum("in_minute").over(day.orderBy("minute")),
                             "deliveries": F.sum("in_minute").over(day), "max_ms": F.max("max_ms").over(day)})
               .withColumn("before", F.col("upto") - F.col("in_minute")))
    reached = lambda rows, p: rows * 100 >= F.col("deliveries") * p
    holds = [~reached(F.col("before"), p) & reached(F.col("upto"), p) for p in DELAY_PERCENTS]
    held = minutes.where(holds[0] | holds[1] | holds[2]).drop("upto", "in_minute")
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("received_day", "minute").orderBy("ms"))
    ordered = delays.join(held, ["received_day", "minute"]).withColumn("upto", upto)
    return ordered.groupBy("received_day").agg(
        F.first("deliveries").alias("deliveries"),
        *[F.min(F.when(reached(F.col("upto"), p), F.col("ms"))).alias(f"p{p}_ms") for p in DELAY_PERCENTS],
        F.first("max_ms").alias("max_ms"))


def escape_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Author names with every apostrophe doubled (the topic's wire format)."""
    return _statuses(spark, source_dir).select(
        "id", F.col("user.name").alias("name"), escape_apostrophes(F.col("user.name")).alias("escaped"))


def created_epoch_millis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation time of each status in whole epoch milliseconds."""
    return _statuses(spark, source_dir).select(
        "id", "created_at", epoch_millis(F.col("created_at")).alias("created_ms"))


def message_key_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message key '0'-'3' of every distinct status id, stable per id."""
    return _statuses(spark, source_dir).select("id").distinct().select(
        "id", message_key(F.col("id")).alias("key"))


def encode_tweet_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flattened status as compact JSON in wire field order, nulls kept."""
    posts = _flatten(_statuses(spark, source_dir))
    return posts.select("tweetId", encode_post(*[F.col(c) for c in posts.columns]).alias("json"))
