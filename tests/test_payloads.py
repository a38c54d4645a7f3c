"""Typed payload decoding, JSON shape reports and the wire encoding."""

import pytest
from pyspark.sql import functions as F

from postlane.functions.payloads import (decode_post_columns, encode_post, with_field_text,
                                         with_parse_report)
from postlane.plans import messages, statuses
from postlane.schemas import TOPIC_RECORD
from tests import brute

# Hand-made payloads covering each rule; every one is invented for the test.
CASES = [
    (None, "null_payload"),
    ("", "null_payload"),
    ("   ", "malformed"),
    ('{"tweetId":1,"createdAt":2,"userId":3,"tweetUserName":"A","countryName":"B","friendsCount":501}', None),
    ('{"tweetid":1,"createdat":2,"friendscount":"700"}', None),
    ('  {"tweetId":1, "createdAt":2}  ', None),
    ('{"friendsCount":9,"createdAt":2,"tweetId":9007199254740993}', None),
    ('{"tweetId":1,"createdAt":2,"friendsCount":1.5}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":700.5}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":1e3}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":true}', "bad_value"),
    ('{"tweetId":-0.0,"createdAt":2}', "bad_value"),
    ('{"tweetId":1,"createdAt":2.0}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":"+5"}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":" 5"}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":99999999999999999999}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":"99999999999999999999"}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":{"n":1}}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"tweetUserName":7}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"countryName":["x"]}', "bad_value"),
    ('{"tweetId":"abc","createdAt":2}', "bad_value"),
    ('{"tweetId":null,"createdAt":2}', "missing_key"),
    ('{"createdAt":2,"userId":3}', "missing_key"),
    ('{"tweetId":1,"createdAt":2,"lang":"en"}', "unknown_field"),
    ('{"tweetId":1,"createdAt":2,"userId":3,"userid":3}', "duplicate_field"),
    ('{"tweetId":1,"createdAt":2,"userId":3,"userId":4}', "duplicate_field"),
    ('{"tweetId":1,"createdAt":2,"lang":"en","lang":"ko"}', "duplicate_field"),
    ('{"tweetId":1,"createdAt":2', "malformed"),
    ('log: {"tweetId":1,"createdAt":2}', "malformed"),
    ('{"tweetId":1,"createdAt":2} trailing', "malformed"),
    ('{"tweetId":1,"createdAt":2}}', "malformed"),
    ('{"tweetId":1,"createdAt":2}] {}', "malformed"),
    ('{"tweetId":1,"createdAt":2}],[{"tweetId":3}', "malformed"),
    ('{"tweetId":1,"createdAt":2}]}', "malformed"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":"700\\n"}', "bad_value"),
    ('{"tweetId":1,"createdAt":2,"countryName":[{"a":1,"a":2}]}', "bad_value"),
    ('{"tweetId":1,"createdAt":2}{"tweetId":3}', "malformed"),
    ("{'tweetId':1,'createdAt':2}", "malformed"),
    ('[{"tweetId":1,"createdAt":2}]', "malformed"),
    ('"just text"', "malformed"),
    ('{"tweetId":1,"createdAt":2,"friendsCount":NaN}', "malformed"),
    ('{"tweetId":1,"createdAt":2,"tweetUserName":"O\'\'Mara \\u00e9 \\"q\\" \\n 스카이 🚀"}', None),
    ('{"tweetId":-9223372036854775808,"createdAt":"-0042"}', None),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    df = spark.createDataFrame([(c[0].encode("utf-8") if c[0] is not None else None,) for c in CASES],
                               "value binary")
    return decode_post_columns(df).collect()


def test_reasons_of_hand_made_payloads(decoded_cases):
    got = [r["reason"] for r in decoded_cases]
    assert got == [c[1] for c in CASES]


def test_decoded_values_match_brute_force(decoded_cases):
    for (payload, _), row in zip(CASES, decoded_cases):
        expected = brute.decode(payload.encode("utf-8") if payload is not None else None)
        got = tuple(row[c] for c in ["tweetid", "createdat", "userid", "tweetusername", "countryname",
                                     "friendscount", "reason"])
        assert got == expected, payload


def test_big_ids_stay_exact(decoded_cases):
    row = decoded_cases[[c[0] for c in CASES].index('{"friendsCount":9,"createdAt":2,"tweetId":9007199254740993}')]
    assert row["tweetid"] == 9007199254740993
    assert decoded_cases[3]["friendscount"] == 501


def test_user_name_apostrophes_undone(decoded_cases):
    names = [c[0] or "" for c in CASES]
    row = decoded_cases[next(i for i, n in enumerate(names) if "Mara" in n)]
    assert row["tweetusername"].startswith("O'Mara é \"q\" \n 스카이")


def test_whole_topic_matches_brute_force(spark, any_dir):
    got = {(r["partition"], r["offset"]): tuple(r)[2:] for r in messages.decode_json_typed(spark, any_dir).collect()}
    expected = {(m["partition"], m["offset"]): brute.decode(m["value"]) for m in brute.topic_rows(any_dir)}
    assert got == expected


def test_rejects_and_counts(spark, sf_dir):
    expected = brute.multiset(brute.decode(m["value"])[-1] for m in brute.topic_rows(sf_dir))
    expected.pop(None)
    got = {r["reason"]: r["messages"] for r in messages.rejects_by_reason(spark, sf_dir).collect()}
    assert got == dict(expected)
    rejected = messages.archive_rejects(spark, sf_dir).collect()
    assert len(rejected) == sum(expected.values())
    assert all(r["reason"] in expected for r in rejected)


def test_parse_tree_report(spark, any_dir):
    got = {(r["partition"], r["offset"]): (r["parsed"], r["fields"])
           for r in messages.parse_json_tree(spark, any_dir).collect()}
    expected = {(m["partition"], m["offset"]): brute.parse_report(m["value"]) for m in brute.topic_rows(any_dir)}
    assert got == expected


def test_parse_report_keeps_order_case_and_repeats(spark):
    df = spark.createDataFrame([(b'{"b":1,"A":2,"b":3}',), (b"[1,2]",), (b"{",), (None,), (b'{"a":1}]',),
                                (b" 12 ",), (b"1] , [2",), (b'"x" "y"',), (b"",)], "value binary")
    got = [tuple(r) for r in with_parse_report(df).select("parsed", "fields").collect()]
    assert got == [(True, ["b", "A", "b"]), (True, None), (False, None), (False, None), (False, None),
                   (True, None), (False, None), (False, None), (False, None)]


def test_unescape_user_names(spark, any_dir):
    got = {(r["partition"], r["offset"]): (r["wire_name"], r["name"])
           for r in messages.unescape_user_names(spark, any_dir).collect()}
    expected = {}
    for m in brute.topic_rows(any_dir):
        d = brute.decode(m["value"])
        if d[-1] is None:
            pairs = brute.parse_pairs(bytes(m["value"]).decode("utf-8"))[1]
            wire = [v for k, v in pairs if k.lower() == "tweetusername"]
            wire = wire[0] if wire else None
            expected[(m["partition"], m["offset"])] = (wire, d[3])
    assert got == expected


def test_field_or_empty(spark, any_dir):
    got = {(r["partition"], r["offset"]): r["country_text"]
           for r in messages.extract_field_or_empty(spark, any_dir).collect()}
    expected = {(m["partition"], m["offset"]): brute.field_or_empty(m["value"], "countryName")
                for m in brute.topic_rows(any_dir)}
    assert got == expected


def test_field_or_empty_distinguishes_absent_and_null(spark):
    df = spark.createDataFrame([(b'{"countryName":null}',), (b'{"x":1}',), (b'{"countryName":"C\\u00f4te"}',),
                                (b'{"countryName":12}',), (b"oops",)], "value binary")
    got = [r[0] for r in with_field_text(df, "countryName").select("field_text").collect()]
    assert got == [None, "", "Côte", "12", ""]


def test_encoding_round_trips_through_decoding(spark, sf_dir):
    encoded = statuses.encode_tweet_json(spark, sf_dir).select(
        F.col("tweetId").alias("status_id"), F.col("json").cast("binary").alias("value"))
    back = decode_post_columns(encoded).collect()
    flat = {}
    for s in brute.rows(sf_dir, "statuses"):
        flat.setdefault(s["id"], set()).add(brute.flatten(s))
    for r in back:
        assert r["reason"] is None
        rec = (r["tweetid"], r["createdat"], r["userid"], r["tweetusername"], r["countryname"], r["friendscount"])
        assert rec in flat[r["status_id"]]


def test_encoding_keeps_nulls_and_field_order(spark):
    df = spark.createDataFrame([(9007199254740993, None, "O'Mara \"x\"\n", None)],
                               "id bigint, c bigint, name string, country string")
    out = df.select(encode_post(F.col("id"), F.col("c"), F.col("c"), F.col("name"), F.col("country"),
                                F.col("c"))).first()[0]
    assert out == ('{"tweetId":9007199254740993,"createdAt":null,"userId":null,'
                   '"tweetUserName":"O\'Mara \\"x\\"\\n","countryName":null,"friendsCount":null}')


def _random_payloads(n=2000, seed=7):
    """Invented payloads that mix valid posts with every kind of damage."""
    import json
    import random
    rnd = random.Random(seed)
    names = ["tweetId", "createdAt", "userId", "tweetUserName", "countryName", "friendsCount"]
    ints = [0, -1, 7, 500, 501, 2**53 + 1, 2**63 - 1, -2**63, 2**63, -2**63 - 1, 10**20]
    texts = ["O'Mara", "O''Mara", "Côte d'Ivoire", "스카이 🚀", 'say "hi"', "back\\slash", "tab\tnew\nline", "", " "]

    def value():
        kind = rnd.randrange(9)
        if kind == 0:
            return json.dumps(rnd.choice(ints))
        if kind == 1:
            return json.dumps(str(rnd.choice(ints)))
        if kind == 2:
            return json.dumps(rnd.choice(["+5", "007", "-0", " 5", "5 ", "1e3", "abc", ""]))
        if kind == 3:
            return rnd.choice(["1.5", "700.5", "1e3", "-0.0", "2E2"])
        if kind == 4:
            return json.dumps(rnd.choice(texts), ensure_ascii=rnd.random() < 0.5)
        if kind == 5:
            return "null"
        if kind == 6:
            return rnd.choice(["true", "false"])
        if kind == 7:
            return rnd.choice(['{"a":1}', "[1,2]", "[]", "{}"])
        return json.dumps(rnd.randrange(-10**6, 10**6))

    def name():
        base = rnd.choice(names + ["lang", "extra"])
        return rnd.choice([base, base.lower(), base.upper(), base])

    out = []
    for _ in range(n):
        fields = [(name(), value()) for _ in range(rnd.randrange(0, 8))]
        if rnd.random() < 0.5:
            fields = [(f, value()) for f in names[:rnd.randrange(2, 7)]] + fields[:rnd.randrange(0, 2)]
        sep = rnd.choice([",", ", ", " ,\n "])
        colon = rnd.choice([":", " : "])
        text = "{" + sep.join(json.dumps(k) + colon + v for k, v in fields) + "}"
        damage = rnd.randrange(12)
        if damage == 0:
            text = text[:rnd.randrange(len(text))]
        elif damage == 1:
            text = "log: " + text
        elif damage == 2:
            text = text + rnd.choice([" x", "}", "]", " {}", ",", "\n"])
        elif damage == 3:
            text = rnd.choice(["", " ", "null", "[]", '"s"', "12", "{'a':1}"])
        elif damage == 4:
            text = "  \n" + text + " \t"
        out.append(text.encode("utf-8"))
    return out


def test_random_payloads_match_brute_force(spark):
    payloads = _random_payloads()
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary").repartition(4)
    got = {r["i"]: tuple(r[c] for c in ["tweetid", "createdat", "userid", "tweetusername", "countryname",
                                         "friendscount", "reason"]) for r in decode_post_columns(df).collect()}
    mismatches = [(payloads[i], got[i], brute.decode(payloads[i])) for i in range(len(payloads))
                  if got[i] != brute.decode(payloads[i])]
    assert not mismatches, mismatches[:5]
    reasons = brute.multiset(g[-1] for g in got.values())
    assert len(reasons) == 7  # every reason and valid payloads all occur
    reports = {r["i"]: (r["parsed"], r["fields"]) for r in with_parse_report(df).collect()}
    assert all(reports[i] == brute.parse_report(payloads[i]) for i in range(len(payloads)))


def test_inferred_decoding_agrees_with_typed_decoding(spark, sf_dir):
    inferred = {(r["partition"], r["offset"]): r for r in messages.decode_json_inferred(spark, sf_dir).collect()}
    typed = messages.decode_json_typed(spark, sf_dir).collect()
    assert len(inferred) == len(typed)
    checked = 0
    for t in typed:
        row = inferred[(t["partition"], t["offset"])]
        raw = row["_corrupt_record"]
        if t["reason"] in ("null_payload", "malformed"):
            continue
        assert raw is None
        if t["reason"] is None and row["tweetId"] is not None and row["tweetid_2"] is None:
            assert row["tweetId"] == t["tweetid"] and row["createdAt"] == t["createdat"]
            checked += 1
    assert checked > 0.9 * len(typed)
    truncated = [r for r in inferred.values() if r["_corrupt_record"] is not None]
    assert truncated and all(r["tweetId"] is None for r in truncated)


def test_inferred_schema_of_odd_payloads(spark):
    """Made-up payloads: names that differ by case, need quotes or look like types; mixed and nested values."""
    payloads = ['{"a":1,"A":"x","b c":null,"n":{"VOID":1},"m":1,"`q`":2}', '{"a":2,"m":"s","e":[{"z":1}],"x: VOID,":3,"VOID":true}',
                "[1]", "{", None]
    records = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset bigint, value string")
    found = messages.decode_inferred(records.withColumn("value", F.col("value").cast("binary")))
    rows = {r["offset"]: r.asDict() for r in found.collect()}
    assert rows[0] == {"partition": 0, "offset": 0, "A": "x", "VOID": None, "`q`": 2, "a_2": 1, "b c": None, "e": None, "m": "1",
                       "n": '{"VOID":1}', "x: VOID,": None, "_corrupt_record": None}
    assert (rows[1]["a_2"], rows[1]["m"], rows[1]["e"], rows[1]["x: VOID,"], rows[1]["VOID"]) == (2, '"s"', '[{"z":1}]', 3, True)
    assert [rows[i]["_corrupt_record"] for i in (2, 3, 4)] == ["[1]", "{", None]
    assert messages.decode_inferred(records.where("offset > 1")).columns == ["partition", "offset", "_corrupt_record"]


def _repeated(spark, folder, records):
    """The duplicate report over (value, topic, partition) records, by payload bytes."""
    rows = [(None, value, topic, partition, i, None, 0) for i, (value, topic, partition) in enumerate(records)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{folder}/topic_messages.parquet")
    found = messages.duplicate_delivery_report(spark, str(folder))
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [
        ("payload", "string"), ("copies", "bigint"), ("partitions", "bigint")]
    rows = found.select(F.col("payload").cast("binary"), "copies", "partitions").collect()
    assert len(rows) == len({bytes(r[0]) for r in rows})
    return {bytes(r[0]): (r[1], r[2]) for r in rows}


@pytest.mark.parametrize("first", [0, -2**31, 2**31 - 64])
@pytest.mark.parametrize("width", [64, 65, 150])
def test_repeated_payloads_over_many_partitions(spark, tmp_path, first, width):
    """Made-up messages on topics with few and with many partitions, numbered from anywhere."""
    numbers = range(min(first, 2**31 - width), min(first, 2**31 - width) + width)
    everywhere = [(b"everywhere", "tweet_spark", p) for p in numbers] * 2
    ends = [(b"ends", "tweet_spark", p) for p in (numbers[0], numbers[-1], numbers[-1], None)]
    assert _repeated(spark, tmp_path, everywhere + ends) == {b"everywhere": (2 * width, width), b"ends": (4, 2)}


def test_repeated_payloads_of_odd_messages(spark, tmp_path):
    """Made-up messages: empty, missing, not UTF-8, of another topic, without a partition, or alike but for a blank."""
    topic = "tweet_spark"
    records = [(None, topic, 0), (None, topic, 1), (b"", topic, 0), (b"", topic, 1), (b"\xff", topic, 0), (b"\xff", topic, 0),
               (b"\xfe", topic, 1), (b"\xfe", topic, 2), (b"lost", topic, None), (b"lost", topic, None), (b"{}", topic, 0),
               (b"{ }", topic, 0), (b"other", "tweet_audit", 5), (b"other", "tweet_audit", 6), (b"other", topic, 5)]
    assert _repeated(spark, tmp_path, records) == {b"\xff": (2, 1), b"\xfe": (2, 2), b"lost": (2, 0)}


def test_no_repeated_payloads_on_an_empty_topic(spark, tmp_path):
    assert _repeated(spark, tmp_path, []) == {}
