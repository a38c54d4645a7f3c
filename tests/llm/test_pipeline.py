"""The corpus pipeline on odd rows: nulls, repeats, clashing names and empty tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


@pytest.fixture(scope="module")
def labels(spark, rows, tmp_path_factory):
    """A folder with made-up labels, none of them toxic: nothing can be learnt, so no document goes."""
    folder = str(tmp_path_factory.mktemp("tables"))
    made = [(r[0], 0) for r in rows if r[0] is not None]
    spark.createDataFrame(made, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_filters_keep_one_of_each_text(spark, docs, rows, labels):
    """Filtering stages return the documents' own columns, also one named like their working column."""
    named = docs.withColumn("pipeline_row", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, named, labels)
        assert found.columns == named.columns, name
        assert {r.pipeline_row for r in found.select("pipeline_row").distinct().collect()} == {"own"}
    squeezed = lambda text: " ".join((text or "").split(" "))
    once = corpus_pipeline.drop_exact_copies(spark, named, labels).collect()
    assert max(Counter(squeezed(r.text) for r in once).values()) == 1
    assert {r.text or "" for r in once} <= {r[1] or "" for r in rows}


def test_encoded_text_reads_back(spark, docs, labels):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in corpus_pipeline.encode_tokens(spark, docs, labels).collect():
        assert r.decoded_text == (r.text or "")
        assert len(r.token_ids) == 4 * len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_stages_take_empty_tables(spark, no_docs, labels):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, labels).count() == 0, name
