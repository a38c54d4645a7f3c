"""Version history, withdrawn posts, replayed rejects and the serving view against brute force."""

from collections import Counter, defaultdict
from datetime import timezone

from postlane.functions.geo import Box
from postlane.operators.filters import in_any_box, matched_boxes, matched_terms, matches_any_term
from postlane.plans import corrections, master, messages, views
from postlane.schemas import MASTER_COLUMNS
from postlane.sources.tables import read_table, table_path
from pyspark.sql import functions as F
from tests import brute


def _rows(df):
    return sorted((tuple(r[c] for c in MASTER_COLUMNS) for r in df.collect()), key=repr)


def test_version_history(spark, any_dir):
    by_key, expected = defaultdict(list), set()
    for key, order, row in sorted(set(brute.master_writes(any_dir)), key=lambda w: w[1]):
        if not by_key[key] or by_key[key][-1][1] != row:
            by_key[key].append((order[1].replace(tzinfo=timezone.utc) if len(order) > 1 else None, row))
    for key, found in by_key.items():
        ends = [start for start, _ in found[1:]] + [None]
        expected |= {(*row, n, start, end) for n, ((start, row), end) in enumerate(zip(found, ends), 1)}
    utc = lambda t: t and t.astimezone(timezone.utc)
    df = corrections.master_version_history(spark, any_dir)
    got = [(*[r[c] for c in MASTER_COLUMNS], r["version"], utc(r["valid_from"]), utc(r["valid_to"])) for r in df.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_withdrawn_posts_stay_away(spark, any_dir, tmp_path):
    gone = {brute.decode(m["value"])[0] for m in brute.rows(any_dir, "topic_messages") if m["topic"] == "tweet_audit"}
    expected = sorted((r for r in brute.master_after_archive(any_dir).values() if r[0] not in gone), key=repr)
    assert _rows(corrections.apply_deletion_notices(spark, any_dir)) == expected

    landed, work = f"{tmp_path}/topic", str(tmp_path / "work")
    records = spark.read.parquet(table_path(any_dir, "topic_messages"))
    records.write.parquet(landed)
    master.archive_topic(spark, landed, work, read_table(spark, any_dir, "material"))
    view = views.view_table(spark, f"{work}/views/view")
    withdrawn = spark.createDataFrame([(i,) for i in gone], "tweetid bigint")
    for _ in range(2):
        corrections.withdraw_posts(spark, work, withdrawn, view)
    # All messages are delivered once more, a year later, and loaded with default arguments.
    records.withColumn("timestamp", F.expr("timestamp + INTERVAL 365 DAYS")).write.mode("append").parquet(landed)
    assert _rows(master.archive_topic(spark, landed, work).read()) == expected
    counts = defaultdict(set)
    for r in expected:
        if r[2] is not None and (r[5] or 0) > 500:
            counts[r[2], r[1]].add(r[5])
    assert {(r[0], r[1]): r[2] for r in view.read().collect()} == {k: max(v) for k, v in counts.items()}


def test_replayed_rejects(spark, any_dir, tmp_path):
    expected = sorted(brute.latest(brute.master_writes(any_dir, extra_fields=True)).values(), key=repr)
    assert _rows(corrections.reprocess_rejects_to_master(spark, any_dir)) == expected

    work = str(tmp_path)
    table = master.archive_topic(spark, table_path(any_dir, "topic_messages"), work, read_table(spark, any_dir, "material"))
    position = lambda rows: Counter((r["partition"], r["offset"]) for r in rows)
    bad = [(m, brute.decode(m["value"])[-1]) for m in brute.topic_rows(any_dir)]
    assert position(corrections.quarantine(spark, work).collect()) == position(m for m, reason in bad if reason)
    still = position(m for m, reason in bad if reason and not (
        reason == "unknown_field" and brute.decode(m["value"], True)[-1] is None))
    for _ in range(3):
        corrections.replay_rejects(spark, work)
        assert position(corrections.quarantine(spark, work).collect()) == still
        assert _rows(table.read()) == expected


def test_served_view(spark, any_dir):
    since = views.REFRESHED_AT
    naive = lambda t: t.replace(tzinfo=timezone.utc)
    writes = brute.master_writes(any_dir)
    expected = {}
    for r in brute.latest(w for w in writes if len(w[1]) == 1 or naive(w[1][1]) < since).values():
        if r[2] is not None and (r[5] or 0) > 500:
            expected[r[2], r[1]] = (max(r[5], expected.get((r[2], r[1]), (0,))[0]), "batch")
    later = brute.latest(((d[2], d[1]), o, d) for _, o, d in writes
                         if len(o) > 1 and naive(o[1]) >= since and d[2] is not None and (d[5] or 0) > 500)
    expected |= {k: (r[5], "realtime") for k, r in later.items()}
    got = views.serve_friendcount_view(spark, any_dir).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_rejects_by_day(spark, any_dir):
    found = ((m["timestamp"].date(), brute.decode(m["value"])[-1]) for m in brute.topic_rows(any_dir))
    got = messages.archive_rejects_by_day(spark, any_dir).collect()
    assert {(r[0], r[1]): r[2] for r in got} == Counter(x for x in found if x[1])


def test_many_terms_and_boxes(spark):
    """Configuration has no size limit."""
    terms, boxes = [f"term{i}" for i in range(12_000)], [Box(i, f"b{i}", i / 100, 0.0, i / 100, 1.0) for i in range(12_000)]
    df = spark.range(1).select(F.lit("A #Term11999, term3 and term12000").alias("text"), F.struct(
        F.lit(119.99).alias("lon"), F.lit(0.5).alias("lat")).alias("geo"), F.lit(None).cast(
        "struct<box:struct<west:double,south:double,east:double,north:double>>").alias("place"))
    row = df.select(matched_terms(F.col("text"), terms), matches_any_term(F.col("text"), terms),
                    matched_boxes(F.col("geo"), F.col("place"), boxes), in_any_box(F.col("geo"), F.col("place"), boxes)).first()
    assert list(row) == [["term11999", "term3"], True, [11999], True]


def test_scrubbed_locations_stay_away(spark, any_dir, tmp_path):
    upto = {}
    for m in brute.rows(any_dir, "topic_messages"):
        row = brute.decode(m["value"])
        if m["topic"] == "tweet_audit" and row[-1] is None and row[2] is not None:
            upto[row[2]] = max(upto.get(row[2], row[0]), row[0])
    covered = lambda author, post: author in upto and post <= upto[author]
    expected = sorted(((*r[:4], None if covered(r[2], r[0]) else r[4], r[5]) for r in brute.master_after_archive(any_dir).values()),
                      key=repr)
    assert _rows(corrections.apply_location_scrub_notices(spark, any_dir)) == expected

    asked = spark.createDataFrame(list(upto.items()), "userid bigint, tweetid bigint")
    statuses = read_table(spark, any_dir, "statuses")
    left = corrections.statuses_without_scrubbed_locations(statuses, asked)
    assert left.columns == statuses.columns
    located = lambda rows: Counter(r["id"] for r in rows if r["place"] is not None or r["geo"] is not None)
    rows = brute.rows(any_dir, "statuses")
    assert left.count() == len(rows)
    assert located(left.collect()) == located(r for r in rows if not covered(r["user"]["id"], r["id"]))
