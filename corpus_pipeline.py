"""Prepares a text corpus for language-model training, stage by stage.

Toxic documents go, then exact copies, then near copies; the sources are mixed to their
target weights, and the mix is encoded into tokens.  Each stage takes (spark, docs, folder of
the source tables) and returns a DataFrame; it is written as Parquet before the next reads it.

Null texts count as empty.  Of repeated rows one stays once copies are dropped.  Columns
that a stage doesn't need pass through, whatever their names, and empty tables give empty results.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.bpe import read_vocabulary, tokenize
from postlane.llm.common import documents, written
from postlane.llm.exact_dedup import exact_copies
from postlane.llm.mixing import mixed_documents
from postlane.llm.simhash_dedup import near_copies
from postlane.llm.toxicity import fit_toxicity, toxicity_of

def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are probably toxic, as learnt from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity_of(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of equal texts."""
    return _kept(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _kept(docs, near_copies)


def _kept(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    """The rows that `find` keeps; a number tells rows apart that share an id."""
    number, taken = "pipeline_row", {c.lower() for c in docs.columns}
    while number in taken:
        number += "_"
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    dropped = find(rows, carry=(number,)).filter(~F.col("kept")).select(number)
    return rows.join(dropped, number, "left_anti").drop(number)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents of each source to its target weight; some are left out, others come twice."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every document's text, and the text that they decode to."""
    return tokenize(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the encoded mix."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
