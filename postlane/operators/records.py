"""Record shaping: nested status -> flat post -> wire message -> view row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.functions.payloads import decode_post_columns, encode_post, payload_text
from postlane.functions.text import epoch_millis, escape_apostrophes, message_key
from postlane.operators.upsert import ORDER, write_order
from postlane.schemas import FRIEND_THRESHOLD, MASTER_COLUMNS, POST_FIELDS, VIEW_COLUMNS


def flatten_statuses(statuses: DataFrame, *keep: str) -> DataFrame:
    """The six-field post record of each status (plus any ``keep`` columns)."""
    return statuses.select(
        *keep,
        F.col("id").alias("tweetId"),
        epoch_millis(F.col("created_at")).alias("createdAt"),
        F.col("user.id").alias("userId"),
        F.col("user.name").alias("tweetUserName"),
        F.col("place.country").alias("countryName"),
        F.col("user.friends_count").alias("friendsCount"),
    )


def post_messages(posts: DataFrame, *keep: str) -> DataFrame:
    """Keyed wire messages of flat posts: key '0'-'3' and the JSON value.

    The user name travels with its apostrophes doubled.
    """
    value = encode_post(F.col("tweetId"), F.col("createdAt"), F.col("userId"),
                        escape_apostrophes(F.col("tweetUserName")), F.col("countryName"),
                        F.col("friendsCount"))
    return posts.select(*keep, message_key(F.col("tweetId")).alias("key"), value.alias("value"))


def master_to_posts(master: DataFrame) -> DataFrame:
    """Master rows in post field names and order."""
    return master.select(*[F.col(c).alias(f) for c, f in zip(MASTER_COLUMNS, POST_FIELDS)])


def decode_messages(messages: DataFrame, *keep, new_fields: tuple = ()) -> DataFrame:
    """Topic records with their payload decoded into master columns and a reason."""
    kept = messages.select(*keep, F.col("value").alias("_payload"))
    return decode_post_columns(kept, "_payload", new_fields=new_fields).drop("_payload")


def valid_writes(messages: DataFrame) -> DataFrame:
    """Valid decoded writes with their position, ready for a keyed upsert."""
    return (decode_messages(messages, "partition", "offset", "timestamp")
            .where(F.col("reason").isNull()).drop("reason"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be stored: position, payload text, reason."""
    return (decode_messages(messages, "partition", "offset", F.col("value").alias("_value"))
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", payload_text(F.col("_value")).alias("payload"), "reason"))


def friend_threshold_rows(rows: DataFrame, threshold: int = FRIEND_THRESHOLD,
                          user: str = "userid", created: str = "createdat",
                          friends: str = "friendscount") -> DataFrame:
    """(userid, createdat, friendscount) of rows strictly above the threshold.

    Column names of the input are mapped to storage case; nothing is
    deduplicated.  Null counts and counts at the threshold drop out.
    """
    return (rows.where(F.col(friends) > F.lit(threshold))
            .select(F.col(user).alias(VIEW_COLUMNS[0]), F.col(created).alias(VIEW_COLUMNS[1]),
                    F.col(friends).alias(VIEW_COLUMNS[2])))


def view_write_rows(messages: DataFrame, threshold: int = FRIEND_THRESHOLD) -> DataFrame:
    """Friend-count view writes carried by topic records, with their write order.

    Valid payloads above the threshold become (userid, createdat,
    friendscount) writes ordered by (timestamp, partition, offset); payloads at
    or below it write nothing.  A view key never has a null user id.
    """
    return view_rows_written(valid_writes(messages), threshold)


def view_rows_written(writes: DataFrame, threshold: int = FRIEND_THRESHOLD) -> DataFrame:
    """The same for payloads that are decoded already (see valid_writes)."""
    return (writes
            .where(F.col("userid").isNotNull() & (F.col("friendscount") > F.lit(threshold)))
            .select(*VIEW_COLUMNS, write_order(1, "timestamp", "partition", "offset").alias(ORDER)))
