"""Text and time expressions used on the wire between ingest and archive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscores.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}_]+"
# Leading or trailing white space, ASCII or Unicode separators.
EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def escape_apostrophes(name: Column) -> Column:
    """Double every apostrophe, the way author names travel on the topic."""
    return F.replace(name, F.lit("'"), F.lit("''"))


def unescape_apostrophes(name: Column) -> Column:
    """Turn each '' back into ', scanning left to right; a lone ' stays."""
    return F.replace(name, F.lit("''"), F.lit("'"))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the Unix epoch, rounded toward negative infinity.

    The input is an instant (TIMESTAMP), so the result does not depend on the
    session time zone.
    """
    return F.unix_millis(ts)


def millis_to_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds (earlier days before 1970)."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def message_key(post_id: Column, partitions: int = 4) -> Column:
    """Message key '0'..'n-1' that depends only on the post id.

    A hash instead of a random draw keeps the key stable under task retries,
    replays and redeliveries, and keeps all versions of a post in one topic
    partition so they stay in order.
    """
    return F.pmod(F.xxhash64(post_id), F.lit(partitions)).cast("string")


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens of a text; null text gives null."""
    return F.split(F.lower(text), TOKEN_SEPARATOR)


def normalize_term(term: Column) -> Column:
    """Trim blanks, lower-case and drop one leading '#' or '@' of a tracked term."""
    trimmed = F.lower(F.regexp_replace(term, EDGE_BLANKS, ""))
    return F.regexp_replace(trimmed, r"^[#@]", "")
