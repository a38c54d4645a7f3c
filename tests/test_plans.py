"""Physical plans: no Python in the hot path, pushdown, pruning, one decode per row."""

import pytest

from postlane.plans import master, messages, statuses, views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonMapInArrow")

BATCH_JOBS = [
    statuses.filter_tracked_terms, statuses.filter_in_box, statuses.filter_terms_or_box,
    statuses.flatten_statuses, statuses.term_match_counts, statuses.box_match_counts,
    statuses.ingest_funnel_counts, statuses.dedupe_status_feed, statuses.escape_user_names,
    statuses.created_epoch_millis, statuses.message_key_spread, statuses.encode_tweet_json,
    messages.message_payload_text, messages.decode_json_typed, messages.rejects_by_reason,
    messages.parse_json_tree, messages.extract_field_or_empty, messages.unescape_user_names,
    messages.topic_partition_progress, messages.duplicate_delivery_report, messages.master_write_counts,
    master.friend_threshold_rows, master.latest_friendcount_per_user, master.archive_merge_actions,
    views.stale_view_rows, views.stream_batch_view_diff,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_threshold_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(master.friend_threshold_rows(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(friendscount), GreaterThan(friendscount,500)]" in plan
    assert "ReadSchema: struct<createdat:bigint,userid:bigint,friendscount:bigint>" in plan


def test_topic_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(messages.decode_json_typed(spark, sf_dir))
    assert "EqualTo(topic,tweet_spark)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


@pytest.mark.parametrize("job", [messages.master_write_counts, master.archive_merge_actions,
                                 messages.rejects_by_reason], ids=lambda j: j.__name__)
def test_payload_parsed_once_per_row(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert plan.count("parseJson(") == 1
    assert plan.count("jsonObjectKeys(") == 1


def test_repeated_payloads_are_shuffled_once(spark, sf_dir):
    plan = _plan(messages.duplicate_delivery_report(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning(") == 1
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
