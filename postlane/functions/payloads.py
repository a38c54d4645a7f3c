"""JSON payload expressions: encoding posts and decoding topic payloads.

All of it is built-in Spark SQL (json_object_keys, json_array_length,
try_parse_json, variant access), so decoding runs inside the JVM in the same
stage as the scan, with no Python in the hot path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.text import unescape_apostrophes
from postlane.schemas import POST_FIELDS

NUMERIC_FIELDS = ["tweetId", "createdAt", "userId", "friendsCount"]
TEXT_FIELDS = ["tweetUserName", "countryName"]

# JSON white space, trimmed before looking at the first and last character.
SHAPE_COLUMNS = ["_txt", "_tree", "_map", "_keys", "_wf"]


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; null stays null and empty stays empty."""
    return value.cast("string")


def encode_post(tweet_id, created_at, user_id, user_name, country, friends) -> Column:
    """Compact JSON object of a post in wire field order, nulls written as null.

    Longs are written as exact JSON integers, text keeps Unicode, quotes and
    newlines as valid JSON escapes.
    """
    record = F.struct(*[c.alias(n) for c, n in zip(
        (tweet_id, created_at, user_id, user_name, country, friends), POST_FIELDS)])
    return F.to_json(record, {"ignoreNullFields": "false"})


def with_json_shape(df: DataFrame, value: str) -> DataFrame:
    """Adds structural facts about the JSON text of ``value``, all null-safe.

    _txt: the payload text.  _tree: the parsed value as a VARIANT.  _map: the
    tree's top-level fields when it is an object; of a repeated name the last
    value counts.  _keys: top-level field names of an object in document order,
    case and repeats kept; null for anything else.  _wf: exactly one JSON value
    with only white space around it.

    The parsers stop after the first value.  The text is therefore also read as
    the first of two array elements, the second being the text's own digest:
    only one complete value leaves the digest in second place.  Objects may
    repeat a name at any depth, which the session setting
    ``spark.sql.variant.allowDuplicateKeys``, switched on here, lets the parser
    accept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = df.withColumn("_txt", payload_text(F.col(value)))
    d = d.withColumn("_tree", F.try_parse_json("_txt"))
    d = d.withColumn("_map", F.try_variant_get("_tree", "$", "map<string,variant>"))
    d = d.withColumn("_keys", F.json_object_keys("_txt"))
    mark = F.md5("_txt")
    pair = F.concat(F.lit("["), F.col("_txt"), F.lit(',"'), mark, F.lit('"]'))
    single = (F.json_array_length(pair) == 2) & (F.get_json_object(pair, "$[1]") == mark)
    return d.withColumn("_wf", F.coalesce(single & F.col("_tree").isNotNull(), F.lit(False)))


# Joins field names while lower-casing them all at once; it cannot occur in
# a name decoded from valid JSON text short of an escaped control character.
_NAME_SEPARATOR = "\u0001"


def lower_names(names: Column) -> Column:
    """Lower-cased copy of an array of names, without a lambda (so the
    projection keeps whole-stage code generation)."""
    joined = F.lower(F.array_join(names, _NAME_SEPARATOR))
    return F.when(F.size(names) == 0, F.array().cast("array<string>")).otherwise(
        F.split(joined, _NAME_SEPARATOR))


def _field_value(fields: Column, names: Column, lower_keys: Column, lower_name: str) -> Column:
    """The variant value of a field matched ignoring case; null when absent."""
    pos = F.array_position(lower_keys, F.lit(lower_name)).cast("int")
    return fields[F.get(names, pos - F.lit(1))]


def _numeric_ok(v: Column, kind: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    digits = s.rlike(r"\A-?[0-9]+\z")
    return (v.isNull() | kind.isin("BIGINT", "VOID")
            | ((kind == "STRING") & digits & s.try_cast("bigint").isNotNull()))


def _numeric_value(v: Column, kind: Column) -> Column:
    return (F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string").try_cast("bigint")))


def _text_ok(v: Column, kind: Column) -> Column:
    return v.isNull() | kind.isin("STRING", "VOID")


def _missing(v: Column, kind: Column) -> Column:
    return v.isNull() | (kind == "VOID")


def decode_post_columns(df: DataFrame, value: str = "value", extra_fields: bool = False,
                        new_fields: tuple = ()) -> DataFrame:
    """Decode the payload column ``value`` against the master schema.

    Adds the six master columns and ``reason``.  A payload is valid when it is
    one JSON object whose field names, ignoring case, are distinct and among
    the six post fields; tweetId and createdAt are present and non-null;
    numeric fields are null, JSON integers or quoted integers within 64 bits;
    text fields are null or strings.  Absent fields are null.  Ids stay exact
    above 2^53.  The user name has its doubled apostrophes undone.  Invalid
    payloads carry null columns and the first failing reason: null_payload,
    malformed, duplicate_field, unknown_field, missing_key or bad_value.  With
    ``extra_fields`` other fields are left out instead of making a payload invalid.
    ``new_fields`` names further text fields that a payload may have, decoded into columns with
    lower-case names; they are stored as carried.

    The work is staged over a few projections so that the parsed tree and each
    field's value are computed once per row and the generated code stays
    small.
    """
    fields = [*POST_FIELDS, *new_fields]
    known = F.array(*[F.lit(f.lower()) for f in fields])
    d = with_json_shape(df, value)
    d = d.withColumn("_lkeys", lower_names(F.col("_keys")))
    d = d.withColumns({f"_v{i}": _field_value(F.col("_map"), F.col("_keys"), F.col("_lkeys"), f.lower())
                       for i, f in enumerate(fields)})
    d = d.withColumns({f"_k{i}": F.schema_of_variant(f"_v{i}") for i in range(len(fields))})
    v = {f: F.col(f"_v{i}") for i, f in enumerate(fields)}
    k = {f: F.col(f"_k{i}") for i, f in enumerate(fields)}
    missing = _missing(v["tweetId"], k["tweetId"]) | _missing(v["createdAt"], k["createdAt"])
    values_ok = F.lit(True)
    for f in NUMERIC_FIELDS:
        values_ok = values_ok & _numeric_ok(v[f], k[f])
    for f in [*TEXT_FIELDS, *new_fields]:
        values_ok = values_ok & _text_ok(v[f], k[f])
    txt = F.col("_txt")
    reason = (F.when(txt.isNull() | (txt == ""), F.lit("null_payload"))
              .when(~F.col("_wf") | F.col("_keys").isNull(), F.lit("malformed"))
              .when(F.size(F.array_distinct("_lkeys")) < F.size("_lkeys"), F.lit("duplicate_field"))
              .when(F.lit(not extra_fields) & (F.size(F.array_except("_lkeys", known)) > 0), F.lit("unknown_field"))
              .when(missing, F.lit("missing_key"))
              .when(~values_ok, F.lit("bad_value")))
    d = d.withColumn("reason", reason)

    def keep(c):
        return F.when(F.col("reason").isNull(), c)

    d = d.withColumns({
        "tweetid": keep(_numeric_value(v["tweetId"], k["tweetId"])),
        "createdat": keep(_numeric_value(v["createdAt"], k["createdAt"])),
        "userid": keep(_numeric_value(v["userId"], k["userId"])),
        "tweetusername": keep(unescape_apostrophes(F.try_variant_get(v["tweetUserName"], "$", "string"))),
        "countryname": keep(F.try_variant_get(v["countryName"], "$", "string")),
        "friendscount": keep(_numeric_value(v["friendsCount"], k["friendsCount"])),
        **{f.lower(): keep(F.try_variant_get(v[f], "$", "string")) for f in new_fields},
    })
    decoded_columns = [f.lower() for f in fields] + ["reason"]
    scratch = ["_txt", "_keys", "_tree", "_wf", "_lkeys", "_map"] + [
        f"_{p}{i}" for p in "vk" for i in range(len(fields))]
    kept = [c for c in d.columns if c not in scratch and c not in decoded_columns]
    # The decoded columns leave through a one-row generator: the optimizer
    # pushes filters on them (reason IS NULL, thresholds) no further down, so
    # the decoding is not copied into every filter and runs once per row.
    decoded = F.struct(*[F.col(c) for c in decoded_columns])
    return d.select(*kept, F.inline(F.array(decoded)))


def with_wire_user_name(df: DataFrame, value: str = "value", name: str = "wire_name") -> DataFrame:
    """Adds tweetUserName as carried in the payload (JSON-decoded, apostrophes
    still doubled; the field name matches ignoring case)."""
    d = with_json_shape(df, value)
    v = _field_value(F.col("_map"), F.col("_keys"), lower_names(F.col("_keys")), "tweetusername")
    return d.withColumn(name, F.try_variant_get(v, "$", "string")).drop(*SHAPE_COLUMNS)


def with_field_text(df: DataFrame, field: str, value: str = "value", name: str = "field_text") -> DataFrame:
    """Adds a top-level field as text: '' when absent or not an object, null for
    JSON null, strings decoded, any other value as its JSON text.

    The field name matches exactly, case included; if it repeats, the first
    occurrence counts.
    """
    d = with_json_shape(df, value)
    d = d.withColumn("_fv", F.col("_map")[F.lit(field)])
    d = d.withColumn("_fk", F.schema_of_variant("_fv"))
    present = F.coalesce(F.col("_wf") & F.array_contains("_keys", F.lit(field)), F.lit(False))
    from_tree = (F.when(F.col("_fk") == "VOID", F.lit(None).cast("string"))
                 .when(F.col("_fk") == "STRING", F.try_variant_get("_fv", "$", "string"))
                 .otherwise(F.to_json("_fv")))
    # The tree keeps the last value of a repeated name; path extraction finds the first.
    repeats = F.size(F.array_distinct("_keys")) < F.size("_keys")
    text = (F.when(~present, F.lit(""))
            .when(~repeats, from_tree)
            .otherwise(F.get_json_object("_txt", "$." + field)))
    return d.withColumn(name, text).drop(*SHAPE_COLUMNS, "_fv", "_fk")


def with_parse_report(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds parsed (the payload is one JSON value) and fields (top-level names of
    a parsed object in document order, case and repeats kept; else null)."""
    d = with_json_shape(df, value)
    d = d.withColumns({"parsed": F.col("_wf"), "fields": F.when(F.col("_wf"), F.col("_keys"))})
    return d.drop(*SHAPE_COLUMNS)
