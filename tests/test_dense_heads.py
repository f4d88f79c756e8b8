from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import dense_heads
from tessera.sources import weights as wt
from tessera.streaming import image_stream

HEADS = {"wide": "deep_head", "narrow": "short_head"}


def forward(x, layers):
    for layer in layers:
        x = x @ layer["kernel"] + layer["bias"]
        if layer["activation"] == "relu":
            x = np.maximum(x, 0)
        elif layer["activation"] == "sigmoid":
            x = 1 / (1 + np.exp(-x))
        elif layer["activation"] == "softmax":
            x = np.exp(x - x.max(axis=1, keepdims=True))
            x = x / x.sum(axis=1, keepdims=True)
    return x


def layer(rng, d, k, activation):
    return {"activation": activation, "kernel": rng.normal(size=(d, k)) / d ** 0.5, "bias": rng.normal(size=k)}


@pytest.fixture(scope="module")
def scored_by_numpy(spark):
    """Maps of two extractors, their heads' weights, and the expected scores.

    The first kernel has more rows and more columns than a tile.
    """
    rng = np.random.default_rng(5)
    heads = {"deep_head": [layer(rng, 1100, 600, "relu"), layer(rng, 600, 7, "softmax")],
             "short_head": [layer(rng, 6, 3, "sigmoid")]}
    weights = wt.layers_to_table(spark, "deep_head", heads["deep_head"]).union(
        wt.layers_to_table(spark, "short_head", heads["short_head"]))
    data, want = [], {}
    for i in range(12):
        extractor, size = ("wide", 1100) if i % 3 else ("narrow", 6)
        x = rng.uniform(size=size).astype(np.float32)
        data.append((i, i, extractor, (1, 1, size, x.tolist())))
        want[i] = forward(x[None].astype(np.float64), heads[HEADS[extractor]])[0]
    data += [(90, 1, "wide", None), (91, 1, "wide", (1, 1, 1100, [1.0])), (92, 1, "other", (1, 1, 1, [1.0]))]
    return spark.createDataFrame(data, image_stream.FEATURE_MAPS_SCHEMA), weights, want


def check(scored, want):
    got = {r["map_id"]: r["probability"] for r in scored.collect()}
    assert sorted(got) == sorted(want)
    for i, p in want.items():
        assert np.allclose(got[i], p, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_heads_of_different_depth_and_activation(spark, scored_by_numpy, broadcast):
    maps, weights, want = scored_by_numpy
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        check(dense_heads.score_heads(maps, weights.union(weights), HEADS), want)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_maps_and_heads_that_do_not_fit(spark, scored_by_numpy):
    maps, weights, _ = scored_by_numpy
    with pytest.raises(Exception, match="takes 6 values"):
        dense_heads.score_heads(maps, weights, {"wide": "short_head"}).collect()
    with pytest.raises(ValueError, match="missing chunks"):
        dense_heads.score_heads(maps, weights.where("chunk <> 1"), HEADS)
    assert dense_heads.score_heads(maps.limit(0), weights, HEADS).count() == 0


def test_stream_scores_each_map_once_over_a_restart(spark, scored_by_numpy, workdir):
    maps, weights, want = scored_by_numpy
    for part in range(2):
        maps.where(f"map_id % 2 = {part}").coalesce(1).write.parquet(f"{workdir}/in/arrival={part}")
        image_stream.finish(image_stream.start_head_scores(
            spark, f"{workdir}/in/*", weights, f"{workdir}/checkpoint", f"{workdir}/scores",
            heads=HEADS))
    scores = image_stream.read_sink(spark, f"{workdir}/scores")
    assert scores.count() == len(want)
    check(scores, want)
