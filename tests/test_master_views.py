"""Master table and friend-count views, checked against brute force."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from postlane.operators.upsert import write_order
from postlane.plans import master, messages, views
from tests import brute

COLS = ["tweetid", "createdat", "userid", "tweetusername", "countryname", "friendscount"]


def _rows(df, cols):
    return brute.multiset(tuple(r[c] for c in cols) for r in df.collect())


def test_archive_topic_to_master(spark, any_dir):
    expected = brute.master_after_archive(any_dir)
    got = _rows(master.archive_topic_to_master(spark, any_dir), COLS)
    assert got == brute.multiset(expected.values())


def test_master_compaction_keeps_rows(spark, sf_dir):
    expected = brute.multiset(brute.master_after_archive(sf_dir).values())
    got = master.master_compaction(spark, sf_dir)
    assert _rows(got, COLS) == expected


def test_compacted_table_has_one_write_per_key(spark, sf_dir):
    from postlane.session import run_dir
    table = master.archive_topic(spark, f"{sf_dir}/topic_messages.parquet", run_dir(spark, "t-compact"),
                                 spark.read.parquet(f"{sf_dir}/material.parquet"))
    before = _rows(table.read(), COLS)
    assert table.writes().count() > len(before)
    table.compact()
    assert table.writes().count() == len(before)
    assert _rows(table.read(), COLS) == before


def test_new_column(spark, any_dir):
    """Payloads may carry lang; the master had six columns."""
    writes = [((r["tweetid"], r["createdat"]), (0,), (*(r[c] for c in COLS), None)) for r in brute.rows(any_dir, "material")]
    for m in brute.topic_rows(any_dir):
        payload = None if m["value"] is None else bytes(m["value"]).decode("utf-8", "replace")
        row, lang = brute.decode(m["value"]), None
        if row[-1] == "unknown_field":
            fields = json.loads(payload, object_pairs_hook=list)
            if {k.lower() for k, _ in fields} - {f.lower() for f in brute.FIELDS} == {"lang"}:
                lang = next(v for k, v in fields if k.lower() == "lang")
                row = brute.decode(m["value"], True)
        if row[-1] is None and isinstance(lang, str | None):
            writes.append(((row[0], row[1]), (1, m["timestamp"], m["partition"], m["offset"]), (*row[:6], lang)))
    got = master.load_master_with_new_column(spark, any_dir)
    assert got.columns == [*COLS, "lang"]
    assert _rows(got, [*COLS, "lang"]) == brute.multiset(brute.latest(writes).values())


def test_archive_merge_actions(spark, any_dir):
    final = brute.master_after_archive(any_dir)
    prior = {(r["tweetid"], r["createdat"]): tuple(r[c] for c in COLS) for r in brute.rows(any_dir, "material")}
    writes = brute.multiset()
    for m in brute.topic_rows(any_dir):
        d = brute.decode(m["value"])
        if d[-1] is None:
            writes[(d[0], d[1])] += 1
    expected = {k: ("insert" if k not in prior else ("unchanged" if prior[k] == final[k] else "update"), n)
                for k, n in writes.items()}
    got = {(r["tweetid"], r["createdat"]): (r["action"], r["writes"])
           for r in master.archive_merge_actions(spark, any_dir).collect()}
    assert got == expected


def test_column_subset_upsert(spark, any_dir):
    prior = {(r["tweetid"], r["createdat"]): tuple(r[c] for c in COLS) for r in brute.rows(any_dir, "material")}
    last = brute.latest(((d[0], d[1]), (m["timestamp"], m["partition"], m["offset"]), d[5])
                        for m in brute.topic_rows(any_dir) for d in [brute.decode(m["value"])] if d[-1] is None)
    expected = dict(prior)
    for k, fc in last.items():
        old = prior.get(k, (k[0], k[1], None, None, None, None))
        expected[k] = old[:5] + (fc,)
    got = _rows(master.column_subset_upsert(spark, any_dir), COLS)
    assert got == brute.multiset(expected.values())


def test_master_write_counts(spark, any_dir):
    per = {}
    for m in brute.topic_rows(any_dir):
        d = brute.decode(m["value"])
        if d[-1] is None:
            per.setdefault((d[0], d[1]), []).append(((m["timestamp"], m["partition"], m["offset"]), d[:6]))
    expected = {}
    for k, ws in per.items():
        ws.sort(key=lambda w: w[0])
        expected[k] = (len(ws), ws[0][1][5], ws[-1][1][5], len({w[1] for w in ws}) > 1)
    got = {(r["tweetid"], r["createdat"]): (r["writes"], r["first_friendscount"], r["last_friendscount"], r["changed"])
           for r in messages.master_write_counts(spark, any_dir).collect()}
    assert got == expected


def test_create_master_if_absent_keeps_data(spark, any_dir):
    got = _rows(master.create_master_if_absent(spark, any_dir), COLS)
    expected = {(r["tweetid"], r["createdat"]): tuple(r[c] for c in COLS) for r in brute.rows(any_dir, "material")}
    assert got == brute.multiset(expected.values())


def test_master_by_created_day(spark, sf_dir):
    df = master.master_by_created_day(spark, sf_dir)
    material = brute.rows(sf_dir, "material")
    assert df.count() == len(material)
    import datetime
    day = datetime.date(2026, 3, 10)
    one_day = df.where(F.col("created_day") == F.lit(day))
    expected = [r for r in material if (datetime.date(1970, 1, 1) + datetime.timedelta(days=r["createdat"] // 86_400_000)) == day]
    assert one_day.count() == len(expected) > 0
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_day" in plan


def _view_rows(rows, threshold=500):
    out = {}
    for r in rows:
        if r["userid"] is not None and r["friendscount"] is not None and r["friendscount"] > threshold:
            k = (r["userid"], r["createdat"])
            out.setdefault(k, set()).add(r["friendscount"])
    return out


def test_friend_threshold_rows_not_deduplicated(spark, any_dir):
    got = _rows(master.friend_threshold_rows(spark, any_dir), ["userid", "createdat", "friendscount"])
    expected = brute.multiset((r["userid"], r["createdat"], r["friendscount"]) for r in brute.rows(any_dir, "material")
                              if r["friendscount"] is not None and r["friendscount"] > 500)
    assert got == expected


def test_batch_view_rebuild(spark, any_dir):
    allowed = _view_rows(brute.rows(any_dir, "material"))
    got = views.batch_view_rebuild(spark, any_dir).collect()
    assert len(got) == len(allowed) == len({(r["userid"], r["createdat"]) for r in got})
    for r in got:
        assert r["friendscount"] in allowed[(r["userid"], r["createdat"])]


def test_batch_refresh_keeps_prior_rows(spark, any_dir):
    allowed = _view_rows(brute.rows(any_dir, "material"))
    prior = {(r["userid"], r["createdat"]): r["friendscount"] for r in brute.rows(any_dir, "friendcount_view")}
    got = {(r["userid"], r["createdat"]): r["friendscount"] for r in views.batch_friendcount_view(spark, any_dir).collect()}
    assert set(got) == set(prior) | set(allowed)
    for k, v in got.items():
        assert v in allowed[k] if k in allowed else v == prior[k]


def test_preview_rows(spark, sf_dir):
    got = [tuple(r) for r in views.preview_view_rows(spark, sf_dir).collect()]
    keys = sorted(_view_rows(brute.rows(sf_dir, "material")))[:20]
    assert [g[:2] for g in got] == keys


def test_stale_view_rows(spark, any_dir):
    by_key = {}
    for r in brute.rows(any_dir, "material"):
        by_key.setdefault((r["userid"], r["createdat"]), []).append(r["friendscount"])
    expected = {}
    for v in brute.rows(any_dir, "friendcount_view"):
        k = (v["userid"], v["createdat"])
        fcs = by_key.get(k, [])
        above = [x for x in fcs if x is not None and x > 500]
        reason = ("no_master_row" if not fcs else "at_or_below_500" if not above
                  else "value_changed" if v["friendscount"] not in above else None)
        if reason:
            expected[k] = (v["friendscount"], reason)
    got = {(r["userid"], r["createdat"]): (r["friendscount"], r["reason"])
           for r in views.stale_view_rows(spark, any_dir).collect()}
    assert got == expected


def test_latest_friendcount_per_user(spark, any_dir):
    best = {}
    for r in brute.rows(any_dir, "material"):
        if r["userid"] is None or r["friendscount"] is None:
            continue
        cand = (r["createdat"], r["friendscount"])
        if r["userid"] not in best or cand > best[r["userid"]]:
            best[r["userid"]] = cand
    got = {r["userid"]: (r["createdat"], r["friendscount"])
           for r in master.latest_friendcount_per_user(spark, any_dir).collect()}
    assert got == best


def _realtime_expected(folder, prior=True, since=None):
    writes = []
    if prior:
        writes += [((r["userid"], r["createdat"]), (0,), r["friendscount"]) for r in brute.rows(folder, "friendcount_view")]
    for m in brute.topic_rows(folder) if since is None else _from(brute.topic_rows(folder), since):
        d = brute.decode(m["value"])
        if d[-1] is None and d[2] is not None and d[5] is not None and d[5] > 500:
            writes.append(((d[2], d[1]), (1, m["timestamp"], m["partition"], m["offset"]), d[5]))
    return brute.latest(writes)


def test_realtime_friendcount_view(spark, any_dir):
    got = {(r["userid"], r["createdat"]): r["friendscount"]
           for r in views.realtime_friendcount_view(spark, any_dir).collect()}
    assert got == _realtime_expected(any_dir)


def _from(rows, moment):
    return [m for m in rows if m["timestamp"].replace(tzinfo=timezone.utc) >= moment]


def test_view_from_latest(spark, any_dir):
    got = {(r["userid"], r["createdat"]): r["friendscount"] for r in views.realtime_view_from_latest(spark, any_dir).collect()}
    assert got == _realtime_expected(any_dir, since=views.VIEW_STARTED_AT)


def test_restart_skips_nothing_that_arrived_meanwhile(spark, sf_dir, tmp_path):
    """The first start leaves history out; a restart goes on from there, not from its own moment."""
    records, landed, start = spark.read.parquet(f"{sf_dir}/topic_messages.parquet"), f"{tmp_path}/topic", views.VIEW_STARTED_AT
    halves = F.col("timestamp") < F.lit(start)
    records.where(halves).write.parquet(landed)
    run = lambda at: views.realtime_view(spark, landed, str(tmp_path / "work"), trigger=None, starting=at)
    assert run(start).read().count() == 0
    records.where(~halves).write.mode("append").parquet(landed)
    got = {(r["userid"], r["createdat"]): r["friendscount"] for r in run("latest").read().collect()}
    assert got == _realtime_expected(sf_dir, prior=False, since=start)


def test_preview_shows_at_most_20_rows_of_each_batch(spark, sf_dir, tmp_path, capfd):
    landed, work = f"{tmp_path}/topic", str(tmp_path / "work")
    spark.read.parquet(f"{sf_dir}/topic_messages.parquet").repartition(3).write.parquet(landed)
    view = views.realtime_view(spark, landed, work, trigger=None, max_files_per_trigger=1, preview_dir=f"{work}/preview")
    shown = spark.read.parquet(f"{work}/preview")
    assert {r["batch_id"]: r["count"] for r in shown.groupBy("batch_id").count().collect()} == {0: 20, 1: 20, 2: 20}
    assert shown.drop("batch_id").join(view.writes(), ["userid", "createdat", "friendscount"], "left_anti").count() == 0
    assert capfd.readouterr().out.count("friendscount: long") == 3
    assert views.preview_micro_batches(spark, sf_dir).columns == ["userid", "createdat", "friendscount", "batch_id"]


def test_stream_batch_view_diff(spark, any_dir):
    realtime = _realtime_expected(any_dir, prior=False)
    allowed = _view_rows(brute.master_after_archive(any_dir).values() and [
        dict(zip(COLS, v)) for v in brute.master_after_archive(any_dir).values()])
    got = {(r["userid"], r["createdat"]): (r["realtime_friendscount"], r["batch_friendscount"])
           for r in views.stream_batch_view_diff(spark, any_dir).collect()}
    for k in set(realtime) | set(allowed):
        rt = realtime.get(k)
        if k in allowed and rt in allowed[k]:
            assert k not in got or len(allowed[k]) > 1
        else:
            assert k in got and got[k][0] == rt
            assert (got[k][1] is None) == (k not in allowed)
    assert set(got) <= set(realtime) | set(allowed)


def test_country_activity(spark, any_dir):
    groups = {}
    for r in (dict(zip(COLS, v)) for v in brute.master_after_archive(any_dir).values()):
        day = (datetime(1970, 1, 1) + timedelta(milliseconds=r["createdat"])).date()
        groups.setdefault((day, r["countryname"]), []).append(r)
    expected = {(*k, len(g), len({r["userid"] for r in g} - {None}), sum((r["friendscount"] or 0) > 500 for r in g))
                for k, g in groups.items()}
    got = [tuple(r) for r in views.country_activity_view(spark, any_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_activity_follows_corrections(spark, tmp_path):
    """A post that moves to another country leaves its old group, which then disappears."""
    master_table = master.provision_master(spark, str(tmp_path / "work"))
    write = lambda country, ts: master_table.write(spark.createDataFrame([(1, 0, 7, "a", country, 900)], master.MASTER).withColumn(
        "_order", write_order(1, F.timestamp_seconds(F.lit(ts)))))
    day = spark.sql("SELECT DATE '1970-01-01' AS created_day")
    for n, country in enumerate(["Peru", None, "Chile"]):
        write(country, n)
        views.refresh_activity(master_table, str(tmp_path / "view"), day)
        assert [r["countryname"] for r in spark.read.parquet(str(tmp_path / "view")).collect()] == [country]
