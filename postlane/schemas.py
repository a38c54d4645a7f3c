"""Declared schemas of every table the jobs read or write.

Streams never infer: each source is read with one of these schemas, so an
empty micro-batch still resolves and a new file cannot change column types.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("screen_name", StringType()),
    StructField("friends_count", LongType()),
    StructField("followers_count", LongType()),
    StructField("verified", BooleanType()),
])

BOX = StructType([
    StructField("west", DoubleType()),
    StructField("south", DoubleType()),
    StructField("east", DoubleType()),
    StructField("north", DoubleType()),
])

PLACE = StructType([
    StructField("country", StringType()),
    StructField("country_code", StringType()),
    StructField("full_name", StringType()),
    StructField("box", BOX),
])

GEO = StructType([
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
])

# Landed status feed: one row per delivery, nested as the feed sends it.
STATUS = StructType([
    StructField("id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("user", USER),
    StructField("place", PLACE),
    StructField("geo", GEO),
    StructField("hashtags", ArrayType(StringType())),
])

# A topic record with the columns a Kafka source delivers.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The flat post record that travels on the topic, in wire field order.
POST_FIELDS = ["tweetId", "createdAt", "userId", "tweetUserName", "countryName", "friendsCount"]
POST = StructType([
    StructField("tweetId", LongType()),
    StructField("createdAt", LongType()),
    StructField("userId", LongType()),
    StructField("tweetUserName", StringType()),
    StructField("countryName", StringType()),
    StructField("friendsCount", LongType()),
])

# Master table: storage-case names of the post fields, keyed by (tweetid, createdat).
MASTER_COLUMNS = [f.lower() for f in POST_FIELDS]
MASTER_KEY = ["tweetid", "createdat"]
MASTER = StructType([StructField(f.name.lower(), f.dataType) for f in POST.fields])

# Friend-count views (realtime and batch), keyed by (userid, createdat).
VIEW_COLUMNS = ["userid", "createdat", "friendscount"]
VIEW_KEY = ["userid", "createdat"]
VIEW = StructType([
    StructField("userid", LongType()),
    StructField("createdat", LongType()),
    StructField("friendscount", LongType()),
])

# Write order carried by every row of a keyed table; the greatest order wins.
# tier separates loads (0: a table loaded before any message) from message
# writes (1), then broker time, partition and offset order messages.
WRITE_ORDER = StructType([
    StructField("tier", IntegerType()),
    StructField("ts", TimestampType()),
    StructField("part", IntegerType()),
    StructField("off", LongType()),
])

TRACK_TERMS = StructType([
    StructField("term_id", LongType()),
    StructField("term", StringType()),
    StructField("kind", StringType()),
    StructField("active", BooleanType()),
    StructField("added_at", TimestampType()),
])

GEO_BOXES = StructType([
    StructField("box_id", LongType()),
    StructField("name", StringType()),
    StructField("west", DoubleType()),
    StructField("south", DoubleType()),
    StructField("east", DoubleType()),
    StructField("north", DoubleType()),
    StructField("active", BooleanType()),
    StructField("created_at", TimestampType()),
])

# Default topic of flattened posts.
POSTS_TOPIC = "tweet_spark"
# Friend counts strictly above this value enter the friend-count views.
FRIEND_THRESHOLD = 500
