"""Pictures and feature maps whose data is null, fits stopped early, and scratch folders on clusters."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tessera.operators import features, images
from tessera.session import checkpoint_root

TENSOR = "struct<height:int,width:int,channels:int,data:array<float>>"


def test_a_picture_without_data_is_rejected_with_its_reason(spark):
    table = spark.createDataFrame([(1, "channels_last", (224, 224, 3, None))], f"image_id long, layout string, tensor {TENSOR}")
    for network, include_top in (("vgg16", True), ("inception_v3", False)):
        kept, rejected = images.prepare(table, network, include_top)
        assert kept.count() == 0
        assert [tuple(r) for r in rejected.collect()] == [(1, "bad_length")]


def test_a_feature_map_without_data_has_a_bad_length(spark):
    table = spark.createDataFrame([(1, 7, "vgg16_pool5", (1, 1, 512, None))], f"map_id long, image_id long, extractor string, tensor {TENSOR}")
    row = features.validate_maps(table).first()
    assert (row["ok"], row["reason"]) == (False, "bad_length")


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
