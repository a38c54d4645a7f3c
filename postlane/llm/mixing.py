"""Mixes the sources of a corpus to target weights, dealt exactly over output shards.

Each source's documents fall into permuted blocks.  A source's target says how many
passes over its blocks the mix takes, and which share of the last pass: an exact quota
of blocks, the last one cut at the document that comes nearest.  A splitting tree then
deals the quotas over the shards: every node hands a uniformly random half of its blocks
to each child, so the sources' counts follow a multivariate hypergeometric law and every
shard gets its fair share of every source.  Each shard draws as many of a source's
permuted blocks as its leaf says, disjoint from other shards', and shuffles its documents.

Only sizes, blocks and sources are aggregated; texts move once, to their shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlane.llm.common import documents, text_of, words_of, written

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, as a share of the words of all sources.
VOLUME = 1.5
#: Most times that a document may be taken.
MOST_PASSES = 2
#: Words that an output shard gets at most on average (about 50 MB of text), and the blocks that hold them.
SHARD_WORDS = 1 << 23
SHARD_BLOCKS = 64


@dataclass
class Mix:
    """sizes: a row per document; sources: size and target of each; draws: where each block's documents go.

    shards: number of output shards, a power of two.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int


def _targets(totals: DataFrame) -> DataFrame:
    """Shares out VOLUME of all words by weight; what passes a source's limit goes to the others by weight.

    With the sources in the order in which they reach their limits, the share per weight is
    settled by the first source that stays below its own.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("full_at", "source_no")
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = totals.withColumn("source_no", F.row_number().over(by_name) - 1).withColumns({
        "weight": F.get(weights, F.col("source_no") % len(WEIGHTS)),
        "limit": F.col("source_size") * float(MOST_PASSES)}).withColumn("full_at", F.col("limit") / F.col("weight"))
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * VOLUME
    level = ranked.withColumn("level", (everything - before) / still)
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
    return level.withColumn("settled", settled.over(Window.partitionBy())["level"]).select(
        "source", "source_no", "source_size",
        F.coalesce(F.least("limit", F.col("weight") * F.col("settled")), "limit").alias("target"))


def _deal(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, blocks) -> (shard, source_no, blocks): the splitting tree, level by level."""
    nodes, width = quotas.withColumn("shard", F.lit(0)), shards
    while width > 1:
        width //= 2
        order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + width), "shard", "source_no", "block"))
        blocks = nodes.select("shard", "source_no", F.explode(F.sequence(F.lit(1), "blocks")).alias("block"))
        half = F.row_number().over(order) % 2 * width
        nodes = (blocks.select("source_no", (F.col("shard") + half).alias("shard"))
                 .groupBy("shard", "source_no").agg(F.count("*").cast("int").alias("blocks")))
    return nodes


def _key(id_col: str, seed: int) -> Column:
    """The permuted place of a document; it also settles the block."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 7) -> Mix:
    """Sizes every document in words and settles which blocks of each source go to which shard."""
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words_of(
        text_of(text_col))).cast("long").alias("size"), _key(id_col, seed).alias("place")), "document-sizes")
    words = sizes.agg(F.sum("size")).first()[0] or 0
    shards = 1 << (max(math.ceil(words * VOLUME / SHARD_WORDS), 1) - 1).bit_length()
    sources = _targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    block_words = F.lit(max(words / (shards * SHARD_BLOCKS), 1.0))
    sources = written(sources.withColumn(
        "source_blocks", F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)).cast("int")), "mix-sources")
    placed = _placed(sizes, sources)
    blocks = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words")).join(
        sources.filter("source_size > 0").select("source_no", "source_size", "target"), "source_no")
    passes = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_PASSES)).cast("int")
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 1), "block"))
    blocks = written(blocks.withColumn("passes", passes).withColumns({
        "rest": F.col("target") - F.col("passes") * F.col("source_size"),
        "words_before": F.sum("words").over(permuted) - F.col("words")}), "mix-blocks")

    whole = blocks.filter("passes > 0").select("source_no", "block", F.explode(F.sequence(
        F.lit(1), "passes")).alias("pass"), F.lit(None).cast("long").alias("upto"))
    last = blocks.filter("words_before + words <= rest").select(
        "source_no", "block", F.lit(0).alias("pass"), F.lit(None).cast("long").alias("upto"))
    cut = blocks.filter("words_before < rest AND words_before + words > rest").select(
        "source_no", "block", (F.col("rest") - F.col("words_before")).alias("wanted"))
    off = F.abs(F.sum("size").over(Window.partitionBy("source_no").orderBy("place")) - F.col("wanted"))
    nearest = (placed.join(cut, ["source_no", "block"]).withColumn("off", off).filter("off < wanted")
               .groupBy("source_no", "block").agg(F.min(F.struct("off", "place"))["place"].alias("upto"))
               .select("source_no", "block", F.lit(0).alias("pass"), "upto"))
    slot = F.row_number().over(Window.partitionBy("source_no").orderBy(
        F.xxhash64(F.lit(seed + 2), "pass", "block"), "pass", "block"))
    taken = written(whole.union(last).union(nearest).withColumn("slot", slot), "mix-quotas")

    leaves = _deal(taken.groupBy("source_no").agg(F.count("*").cast("int").alias("blocks")), shards, seed)
    upper = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard")).cast("int")
    slots = leaves.withColumn("upper", upper).select("source_no", "shard", F.explode(F.sequence(
        F.col("upper") - F.col("blocks") + 1, F.col("upper"))).alias("slot"))
    draws = taken.join(slots, ["source_no", "slot"]).groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard", "upto"))).alias("draws"))
    return Mix(sizes, sources, written(draws, "mix-draws"), shards)


def _placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds source_no and block to rows that have source and place."""
    known = sources.select(F.col("source").alias("known_source"), "source_no", "source_blocks")
    return rows.join(known, F.col("source").eqNullSafe(F.col("known_source"))).withColumn(
        "block", F.pmod(F.col("place"), F.col("source_blocks")).cast("int")).drop("known_source", "source_blocks")


def _shards(rows: DataFrame, mix: Mix) -> DataFrame:
    """Adds the list of shards that take a copy of each row; rows have source and place."""
    taken = F.filter("draws", lambda d: d["upto"].isNull() | (F.col("place") <= d["upto"]))
    return _placed(rows, mix.sources).join(mix.draws, ["source_no", "block"], "left").withColumn(
        "shards", F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<int>")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 7) -> DataFrame:
    """The mix itself: the documents that the shards drew, a row per copy, each shard one shuffled partition.

    Keeps the columns of `docs`.  Null texts have no words; a null source is a source of its
    own; rows with the same id are taken together.  Sources without words have no target and
    are left out.  An empty table gives an empty mix.
    """
    mix = plan_mix(docs, id_col, text_col, source_col, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source_col).alias("source"), _key(id_col, seed).alias("place"))
    copies = _shards(rows, mix).select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartitionById(mix.shards, F.col("shard"))
            .sortWithinPartitions(F.xxhash64(F.lit(seed + 3), "place", "copy")).select("doc.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes of it."""
    mix = plan_mix(documents(spark, source_dir))
    return _shards(mix.sizes, mix).join(mix.sources.select("source_no", "source_size", "target"), "source_no").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"), "shards")
