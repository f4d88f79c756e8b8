"""Queries whose results SQL cannot state, checked against exact values or known properties."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.plans import corpus_queries, image_queries, model_queries


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_sketches_stay_within_their_bounds(spark, small):
    corpus = corpus_queries.load_corpus(spark, small)
    exact_terms = ops.tokens(corpus).select("term").distinct().count()
    est = corpus_queries.corpus_approx_distinct_terms(spark, small).first()[0]
    assert abs(est - exact_terms) <= 0.05 * exact_terms

    n_docs = corpus.select("doc_id").distinct().count()
    dfs = dict(ops.term_counts(corpus).groupBy("term").count().collect())
    got = dict(corpus_queries.corpus_frequent_terms(spark, small).collect())
    assert all(df_ >= 0.009 * n_docs for t, df_ in ((t, dfs[t]) for t in got))
    assert {t for t, d in dfs.items() if d >= 0.01 * n_docs} <= set(got)
    assert all(abs(got[t] - dfs[t]) <= 0.001 * n_docs for t in got)

    sizes = sorted(r["tokens"] for r in ops.document_profile(corpus).collect())
    for q, v in corpus_queries.corpus_length_quantiles(spark, small).collect():
        lo, hi = (q - 0.01) * len(sizes), (q + 0.01) * len(sizes)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert ranks and any(lo <= r <= hi + 1 for r in ranks)


def test_model_checks_meet_their_error_limits(spark, small):
    rows = model_queries.linear_model_check(spark, small).collect()
    df = spark.read.parquet(os.path.join(small, "regression_samples.parquet")).where("target is not null")
    mean_sq = dict(df.groupBy("dataset").agg(F.avg(F.col("target") ** 2)).collect())
    assert {r["split"] for r in rows} == {"train", "validation"}
    for r in rows:
        assert r["mse"] < 1e-6 * mean_sq[r["dataset"]]
        assert r["mae"] < 1e-3 * np.sqrt(mean_sq[r["dataset"]])

    fits = {r["dataset"]: r for r in model_queries.logistic_fits(spark, small).collect()}
    soft = {r["dataset"]: r for r in model_queries.softmax_index_fits(spark, small).collect()}
    checks = {(r["dataset"], r["split"]): r for r in model_queries.logistic_model_check(spark, small).collect()}
    for ds, f in fits.items():
        assert soft[ds]["train_cross_entropy"] == pytest.approx(f["train_log_loss"], rel=1e-8)
        assert soft[ds]["n_train"] == f["n_train"] == checks[(ds, "train")]["n_rows"]
        # The check clips p to [1e-7, 1 - 1e-7], which moves a row's loss by about 1e-7 at
        # most once the fit is confident (separable data drives the unclipped loss to 0).
        assert checks[(ds, "train")]["log_loss"] == pytest.approx(f["train_log_loss"], abs=2e-7)

    multi = {r["dataset"]: r for r in model_queries.softmax_fits(spark, small).collect()}
    mchecks = {(r["dataset"], r["split"]): r for r in model_queries.softmax_model_check(spark, small).collect()}
    for ds, f in multi.items():
        k = int(ds.rsplit("_k", 1)[1])
        assert len(f["bias"]) == k and all(len(row) == k for row in f["weights"])
        assert mchecks[(ds, "train")]["cross_entropy"] == pytest.approx(f["train_cross_entropy"],
                                                                       rel=1e-6, abs=1e-6)


def test_network_queries_have_the_derived_shapes(spark, medium):
    images = spark.read.parquet(os.path.join(medium, "images.parquet")).select(
        "image_id", "tensor.height", "tensor.width").collect()
    side = {r["image_id"]: (r["height"], r["width"]) for r in images}

    for r in image_queries.vgg16_features(spark, medium).collect():
        h, w = side[r["image_id"]]
        assert (r["height"], r["width"], r["channels"]) == (h // 32, w // 32, 512)
        assert len(r["features"]) == r["height"] * r["width"] * 512 and min(r["features"]) >= 0

    def reduce2(v):
        return (v - 3) // 2 + 1

    def inception(s):
        return reduce2(reduce2(reduce2(reduce2(reduce2(s) - 2) - 2)))

    for r in image_queries.inception_v3_features(spark, medium).collect():
        h, w = side[r["image_id"]]
        assert (r["height"], r["width"], r["channels"]) == (inception(h), inception(w), 2048)

    def reduce3(v):
        return (v - 3) // 3 + 1

    def alex(s):
        return reduce3(reduce3(reduce3(reduce3(s + 10) + 6) + 2) + 2)

    for r in image_queries.alexnet_features(spark, medium).collect():
        h, w = side[r["image_id"]]
        assert (r["height"], r["width"], r["channels"]) == (alex(h), alex(w), 256)

    for r in image_queries.vgg16_scores(spark, medium).collect():
        assert side[r["image_id"]] == (224, 224)
        assert len(r["probability"]) == 1000 and sum(r["probability"]) == pytest.approx(1.0)

    top = image_queries.vgg16_top5(spark, medium).collect()
    assert top and all(r["name"] is not None for r in top)
    assert sorted({r["rank"] for r in top}) == [1, 2, 3, 4, 5]


def test_inception_top5_ranks_named_classes(spark, data_dir):
    top = image_queries.inception_v3_top5(spark, os.path.join(data_dir, "sf0.1")).collect()
    by_image = {}
    for r in top:
        by_image.setdefault(r["image_id"], []).append(r)
    assert by_image
    for picks in by_image.values():
        picks.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in picks] == [1, 2, 3, 4, 5]
        probs = [r["probability"] for r in picks]
        assert probs == sorted(probs, reverse=True) and all(r["name"] for r in picks)
