"""Streaming jobs: outputs read back after the streams drained their input."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from postlane import schemas
from postlane.plans import master, messages, views
from postlane.session import run_dir
from postlane.sources.streams import topic_stream
from tests import brute

COLS = ["tweetid", "createdat", "userid", "tweetusername", "countryname", "friendscount"]


def _expected_messages(folder):
    out = brute.multiset()
    for s in brute.published(folder):
        rec = brute.flatten(s)
        name = None if rec[3] is None else rec[3].replace("'", "''")
        out[json.dumps(dict(zip(brute.FIELDS, rec[:3] + (name,) + rec[4:])), ensure_ascii=False)] += 1
    return out


def _key_laws(rows):
    by_id = {}
    for key, value in rows:
        assert key in {"0", "1", "2", "3"}
        tid = json.loads(value)["tweetId"]
        assert by_id.setdefault(tid, key) == key


class Recorder:
    """Stands in for a session and its stream reader, and keeps the options that they get."""

    def __init__(self):
        self.given = {}
        self.readStream = self

    def format(self, name):
        self.given["format"] = name
        return self

    def option(self, name, value):
        self.given[name] = value
        return self

    def options(self, **more):
        self.given |= more
        return self

    def load(self):
        return self.given


def test_kafka_topics_are_read_with_a_cap_and_a_position():
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    read = lambda **more: topic_stream(Recorder(), fmt="kafka", options=servers, **more)
    assert read(max_offsets_per_trigger=100) == {"format": "kafka", "subscribe": schemas.POSTS_TOPIC, "startingOffsets": "earliest",
                                                 "maxOffsetsPerTrigger": 100, **servers}
    assert read(starting="latest")["startingOffsets"] == "latest"
    assert read(starting=datetime.datetime(1970, 1, 2, tzinfo=datetime.timezone.utc))["startingTimestamp"] == "86400000"


def test_topic_folders_record_their_first_start(spark, sf_dir):
    with pytest.raises(ValueError, match="start_dir"):
        topic_stream(spark, sf_dir, starting="latest")


def test_payload_text(spark, any_dir):
    got = brute.multiset(r["value"] for r in messages.message_payload_text(spark, any_dir).collect())
    exp = brute.multiset(None if m["value"] is None else bytes(m["value"]).decode("utf-8", errors="replace")
                         for m in brute.topic_rows(any_dir))
    assert got == exp


def _threshold_expected(folder):
    out = brute.multiset()
    for m in brute.topic_rows(folder):
        d = brute.decode(m["value"])
        if d[-1] is None and d[5] is not None and d[5] > 500:
            out[(d[2], d[1], d[5])] += 1
    return out


def valid_post_ids(decoded):
    """A user handler for the test: ids of valid posts."""
    return decoded.where(F.col("reason").isNull()).select("tweetid")


def test_republish_round_trip(spark, sf_dir):
    rows = streams_republish = master.republish_master_to_topic(spark, sf_dir).collect()
    material = brute.rows(sf_dir, "material")
    assert len(rows) == len(material)
    _key_laws([(r["key"], r["value"]) for r in streams_republish])
    back = brute.multiset(brute.decode(r["value"].encode("utf-8"))[:6] for r in rows)
    assert back == brute.multiset(tuple(m[c] for c in COLS) for m in material)


def test_empty_micro_batch_writes_nothing(spark, sf_dir):
    work = run_dir(spark, "t-empty")
    empty = f"{work}/empty_topic"
    spark.createDataFrame([], schemas.TOPIC_RECORD).write.parquet(empty)
    view = views.realtime_view(spark, empty, work, trigger=None)
    assert view.read().count() == 0


def _split_topic(spark, folder, dest, files=4):
    # Test input: the captured topic re-landed as several files, one per micro-batch.
    (spark.read.parquet(f"{folder}/topic_messages.parquet").repartitionByRange(files, "timestamp")
     .write.mode("overwrite").parquet(dest))
    return dest


def test_results_do_not_depend_on_batch_boundaries(spark, any_dir):
    work = run_dir(spark, "t-boundaries")
    landed = _split_topic(spark, any_dir, f"{work}/landed")
    prior = spark.read.parquet(f"{any_dir}/friendcount_view.parquet")
    batches = []
    view = views.realtime_view(spark, landed, work, prior, trigger=None, max_files_per_trigger=1,
                               after_write=batches.append)
    assert len(batches) == 4
    assert {(r["userid"], r["createdat"]): r["friendscount"] for r in view.read().collect()} == \
        {(r["userid"], r["createdat"]): r["friendscount"] for r in views.realtime_friendcount_view(spark, any_dir).collect()}
    material = spark.read.parquet(f"{any_dir}/material.parquet")
    archived = master.archive_topic(spark, landed, run_dir(spark, "t-boundaries-archive"), material,
                                    max_files_per_trigger=1)
    assert brute.multiset(tuple(r[c] for c in COLS) for r in archived.read().collect()) == \
        brute.multiset(brute.master_after_archive(any_dir).values())
