"""Image and feature-map queries over a folder of tables, as functions of (spark, tables_dir).

Tables: ``images``, ``feature_maps``, ``model_weights`` and ``class_names``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dense_heads
from tessera.operators import features as fo
from tessera.operators import images as io
from tessera.operators import inference
from tessera.plans.corpus_queries import table_path
from tessera.session import scratch_path
from tessera.sources.weights import read_weights


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "images"))


def _maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "feature_maps"))


def picture_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.shape_check(_images(spark, tables_dir))


def pictures_channels_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.channels_last(_images(spark, tables_dir)).select("image_id", "tensor")


def pictures_rescaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.rescale(io.channels_last(_images(spark, tables_dir))).select("image_id", "tensor")


def pictures_mean_centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.mean_center(io.channels_last(_images(spark, tables_dir))).select("image_id", "tensor")


def _prepared(spark: SparkSession, tables_dir: str, network: str, include_top: bool) -> DataFrame:
    kept, rejected = io.prepare(_images(spark, tables_dir), network, include_top)
    rejected.write.mode("overwrite").parquet(scratch_path(spark, f"{network}_rejected"))
    return kept


def pictures_for_inception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures ready for Inception V3 feature extraction; rejects are stored with reasons."""
    return _prepared(spark, tables_dir, "inception_v3", False)


def pictures_for_vgg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures ready for the VGG16 classifier; rejects are stored with reasons."""
    return _prepared(spark, tables_dir, "vgg16", True)


def maps_pooled_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.pool(_maps(spark, tables_dir), "avg")


def maps_pooled_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.pool(_maps(spark, tables_dir), "max")


def maps_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.pool(_maps(spark, tables_dir), "flatten")


def maps_concatenated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.concat_branches(_maps(spark, tables_dir))


def maps_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.normalize(_maps(spark, tables_dir))


def map_channel_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.channel_statistics(_maps(spark, tables_dir))


def map_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map checks; rejected maps are written to a quarantine table."""
    checked = fo.validate_maps(_maps(spark, tables_dir))
    target = scratch_path(spark, "feature_map_quarantine")
    _maps(spark, tables_dir).join(checked.where("NOT ok"), "map_id").write.mode("overwrite").parquet(target)
    return checked


def head_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = read_weights(spark, table_path(tables_dir, "model_weights"))
    return dense_heads.score_heads(_maps(spark, tables_dir), weights)


def head_top_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = spark.read.parquet(table_path(tables_dir, "class_names"))
    return fo.top_classes(head_scores(spark, tables_dir), names, 5)


# --- networks over pictures (weights generated from a seed) -----------------------------

NETWORK_SEED = 0


def _alexnet_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = _images(spark, tables_dir)
    return io.channels_last(images.where(F.col("tensor.channels") == 3)).select("image_id", "tensor")


def vgg16_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = io.prepare(_images(spark, tables_dir), "vgg16", include_top=False)
    return inference.run_network(kept, "vgg16", include_top=False, seed=NETWORK_SEED)


def inception_v3_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = io.prepare(_images(spark, tables_dir), "inception_v3", include_top=False)
    return inference.run_network(kept, "inception_v3", include_top=False, seed=NETWORK_SEED)


def alexnet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.run_network(_alexnet_input(spark, tables_dir), "alexnet", include_top=False,
                                 seed=NETWORK_SEED)


def vgg16_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = io.prepare(_images(spark, tables_dir), "vgg16", include_top=True)
    return inference.run_network(kept, "vgg16", include_top=True, classes=1000, seed=NETWORK_SEED)


def inception_v3_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = io.prepare(_images(spark, tables_dir), "inception_v3", include_top=True)
    return inference.run_network(kept, "inception_v3", include_top=True, classes=1000,
                                 seed=NETWORK_SEED)


def alexnet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.run_network(_alexnet_input(spark, tables_dir), "alexnet", include_top=True,
                                 classes=1000, seed=NETWORK_SEED)


def _named_top5(spark: SparkSession, tables_dir: str, network: str) -> DataFrame:
    names = spark.read.parquet(table_path(tables_dir, "class_names"))
    classes = names.agg(F.max("class_id")).first()[0] + 1
    kept, _ = io.prepare(_images(spark, tables_dir), network, include_top=True)
    scored = inference.run_network(kept, network, include_top=True, classes=classes,
                                   seed=NETWORK_SEED)
    return fo.top_classes(scored, names, 5, key="image_id")


def vgg16_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most probable named classes per 224-pixel picture, by a VGG16 classifier
    with one output per stored class name."""
    return _named_top5(spark, tables_dir, "vgg16")


def inception_v3_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most probable named classes per 299-pixel picture, by an Inception V3
    classifier with one output per stored class name."""
    return _named_top5(spark, tables_dir, "inception_v3")


def vgg16_pooled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VGG16 convolutional features of every large-enough picture, averaged per channel."""
    kept, _ = io.prepare(_images(spark, tables_dir), "vgg16", include_top=False)
    return inference.run_network(kept, "vgg16", include_top=False, seed=NETWORK_SEED, pooling="avg")


def inception_v3_pooled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inception V3 features of every large-enough picture, the maximum per channel."""
    kept, _ = io.prepare(_images(spark, tables_dir), "inception_v3", include_top=False)
    return inference.run_network(kept, "inception_v3", include_top=False, seed=NETWORK_SEED,
                                 pooling="max")
