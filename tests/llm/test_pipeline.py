"""The stages of the corpus pipeline, one by one and in turn.  Texts and insults are made up for the tests."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline
from tessera.llm.texts import store

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ro", "sa") for b in ("ran", "tol", "nir", "sul", "ged")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of documents, some toxic, copied or nearly copied, and their labels."""
    folder = tempfile.mkdtemp(prefix="tessera-test-")
    docs = [(k, prose(k, 80) + (" you grobnik splunter" if k % 5 == 0 else ""), "abc"[k % 3]) for k in range(400)]
    docs += [(1000 + k, prose(k, 80), "a") for k in range(1, 50, 5)] + [(2000 + k, prose(k, 80) + " more", "b") for k in range(2, 50, 5)]
    docs += [(3000, None, None), (3001, "", "a")]
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], "doc_id long, text string, lang string, source string, score int"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, tables), "stage")
        assert docs.columns[:len(columns)] == columns, name
        ids.append(Counter(r["doc_id"] for r in docs.select("doc_id").collect()))
    clean = {k for k in range(400) if k % 5}
    assert clean <= set(ids[0]) and not {k for k in range(400) if k % 5 == 0} & set(ids[0])
    assert set(ids[0]) - set(ids[1]) == {1000 + k for k in range(1, 50, 5)} | {3001}
    assert set(ids[1]) - set(ids[2]) == {2000 + k for k in range(2, 50, 5)}
    assert max(ids[3].values()) <= 3 and ids[4] == ids[3]


def test_positions_keep_the_order_of_several_files(spark):
    rows = spark.range(5000).withColumnRenamed("id", "place").withColumn("text", corpus_pipeline.F.repeat(corpus_pipeline.F.lit("x "), 5))
    # Later files are the larger ones, so that they are read first.
    stored = store(rows.repartitionByRange(8, corpus_pipeline.F.sqrt("place")).sortWithinPartitions("place"), "ordered")
    got = corpus_pipeline.encode(spark, stored, "").orderBy("position").collect()
    assert [r["place"] for r in got] == list(range(5000))
    assert corpus_pipeline.encode(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string"), "").first()["position"] is not None
