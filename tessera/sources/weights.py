"""Weight tables: stored model parameters, their checks, and saved models.

A weight table has one row per model, layer, parameter and chunk:
``(model, layer_index, layer, activation, param, shape, chunk, data)``.  A
parameter's values are its chunks' data joined in chunk order; a kernel of
shape ``[d, k]`` is row-major, entry (i, j) at position ``i * k + j``.

A saved model is a folder holding its weight table (``params``) and one
structure row per layer (``layers``): order, name, activation and the
declared shapes.  Loading checks every parameter against the structure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("layer_index", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("activation", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("data", T.ArrayType(T.DoubleType())),
])

CHUNK_SIZE = 8192
PARAM_KEY = ["model", "layer_index", "param"]


def read_weights(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(*paths)


def shape_size(shape) -> F.Column:
    """Product of a shape array, as a long."""
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def parameter_check(weights: DataFrame) -> DataFrame:
    """(model, layer_index, param, expected, stored, chunks, complete) per parameter.

    Rows repeating a (model, layer_index, param, chunk) are copies and count
    once.  Only fixed-width values are aggregated, so every step is a hash
    aggregate.
    """
    rows = weights.select(*PARAM_KEY, "chunk", shape_size(F.col("shape")).alias("expected"),
                          F.size("data").cast("long").alias("stored")).distinct()
    return rows.groupBy(*PARAM_KEY).agg(
        F.max("expected").alias("expected"),
        F.sum("stored").cast("long").alias("stored"),
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.min("chunk").alias("lo"), F.max("chunk").alias("hi"),
    ).select(*PARAM_KEY, "expected", "stored", "chunks",
             ((F.col("stored") == F.col("expected")) & (F.col("lo") == 0)
              & (F.col("hi") == F.col("chunks") - 1)).alias("complete"))


def parameter_counts(weights: DataFrame) -> DataFrame:
    """(model, layers, parameters) from declared shapes; missing chunks do not matter."""
    params = (weights.select(*PARAM_KEY, shape_size(F.col("shape")).alias("size"))
              .groupBy(*PARAM_KEY).agg(F.max("size").alias("size")))
    return params.groupBy("model").agg(
        F.count_distinct("layer_index").cast("int").alias("layers"),
        F.sum("size").cast("long").alias("parameters"))


def assemble(weights: DataFrame) -> DataFrame:
    """One row per parameter: (model, layer_index, layer, activation, param, shape, values).

    Chunks are joined in chunk order; a repeated chunk (a copy) is used once.
    Use on complete parameters only.
    """
    g = weights.groupBy(*PARAM_KEY).agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("chunk", "data")))).alias("chunks"),
        F.collect_set(F.struct("layer", "activation", "shape")).alias("meta"))
    meta = F.get(F.col("meta"), 0)
    return g.select("model", "layer_index", meta["layer"].alias("layer"),
                    meta["activation"].alias("activation"), "param", meta["shape"].alias("shape"),
                    F.flatten(F.transform("chunks", lambda c: c["data"])).alias("values"))


def loadable_models(weights: DataFrame) -> DataFrame:
    """(model, loadable): whether every parameter of the model is complete."""
    return parameter_check(weights).groupBy("model").agg(F.bool_and("complete").alias("loadable"))


def dense_layers(weights: DataFrame) -> DataFrame:
    """One row per dense layer: (model, layer_index, activation, d, k, kernel, bias)."""
    p = assemble(weights)
    kern = p.where(F.col("param") == "kernel").select(
        "model", "layer_index", "activation",
        F.get("shape", 0).alias("d"), F.get("shape", 1).alias("k"), F.col("values").alias("kernel"))
    bias = p.where(F.col("param") == "bias").select(
        "model", "layer_index", F.col("values").alias("bias"))
    return kern.join(bias, ["model", "layer_index"])


def layers_to_table(spark: SparkSession, model: str, layers: list[dict]) -> DataFrame:
    """A weight table for a model given as layers with NumPy ``kernel`` and ``bias``."""
    rows = []
    for idx, layer in enumerate(layers):
        for param in ("kernel", "bias"):
            arr = np.asarray(layer[param], dtype=np.float64)
            flat = arr.ravel().tolist()
            for c in range(max(1, -(-len(flat) // CHUNK_SIZE))):
                rows.append((model, idx, layer.get("layer", "dense"), layer["activation"], param,
                             [int(s) for s in arr.shape], c,
                             flat[c * CHUNK_SIZE:(c + 1) * CHUNK_SIZE]))
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


# --- saving and loading --------------------------------------------------------------

def save_weights(weights: DataFrame, path: str) -> None:
    """Write parameters (the weight table rows) to ``path``, replacing earlier output."""
    weights.select(*WEIGHTS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str, expected: DataFrame) -> DataFrame:
    """Load saved parameters, refusing any whose shape differs from ``expected``.

    ``expected`` lists (model, layer_index, param, shape) of the receiving
    model.  Returns assembled parameters (see :func:`assemble`).
    """
    stored = read_weights(spark, path)
    declared = stored.select(*PARAM_KEY, F.col("shape").alias("stored_shape")).distinct()
    mismatch = (expected.select(*PARAM_KEY, "shape")
                .join(declared, PARAM_KEY, "full_outer")
                .where(~F.coalesce(F.col("shape") == F.col("stored_shape"), F.lit(False))))
    bad = mismatch.limit(5).collect()
    if bad:
        raise ValueError("saved parameters do not fit the model: " + "; ".join(
            f"{r['model']} layer {r['layer_index']} {r['param']}: expected {r['shape']}, "
            f"stored {r['stored_shape']}" for r in bad))
    incomplete = parameter_check(stored).where(~F.col("complete")).limit(5).collect()
    if incomplete:
        raise ValueError("saved parameters are incomplete: " + ", ".join(
            f"{r['model']}/{r['layer_index']}/{r['param']}" for r in incomplete))
    return assemble(stored)


def save_model(weights: DataFrame, path: str) -> None:
    """Save whole models: structure rows under ``path/layers``, parameters under ``path/params``."""
    base = path.rstrip("/")
    grouped = weights.groupBy("model", "layer_index").agg(
        F.collect_set(F.struct("layer", "activation")).alias("meta"),
        F.map_from_entries(F.collect_set(F.struct("param", "shape"))).alias("shapes"))
    meta = F.get(F.col("meta"), 0)
    structure = grouped.select("model", "layer_index", meta["layer"].alias("layer"),
                               meta["activation"].alias("activation"), "shapes")
    structure.write.mode("overwrite").parquet(f"{base}/layers")
    save_weights(weights, f"{base}/params")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load models saved by :func:`save_model` as a weight table, checked against their structure."""
    base = path.rstrip("/")
    structure = spark.read.parquet(f"{base}/layers")
    expected = structure.select("model", "layer_index",
                                F.explode("shapes").alias("param", "shape"))
    load_weights(spark, f"{base}/params", expected)
    params = read_weights(spark, f"{base}/params")
    return params.join(structure.select("model", "layer_index",
                                        F.col("layer").alias("s_layer"),
                                        F.col("activation").alias("s_activation")),
                       ["model", "layer_index"]).select(
        "model", "layer_index", F.col("s_layer").alias("layer"),
        F.col("s_activation").alias("activation"), "param", "shape", "chunk", "data")


# --- Reference SQL (DuckDB) ----------------------------------------------------------
WEIGHT_TABLE_CHECK_SQL = """
SELECT model, layer_index, param,
       list_reduce(list_transform(any_value(shape), lambda x: x::BIGINT), lambda a, b: a * b)::BIGINT AS expected,
       sum(len(data))::BIGINT AS stored, count(*)::INTEGER AS chunks,
       sum(len(data)) = list_reduce(list_transform(any_value(shape), lambda x: x::BIGINT), lambda a, b: a * b)
         AND min(chunk) = 0 AND max(chunk) = count(*) - 1 AS complete
FROM model_weights GROUP BY model, layer_index, param"""

MODEL_PARAMETER_COUNTS_SQL = """
WITH p AS (SELECT model, layer_index, param,
                  list_reduce(list_transform(any_value(shape), lambda x: x::BIGINT), lambda a, b: a * b) AS size
           FROM model_weights GROUP BY model, layer_index, param)
SELECT model, count(DISTINCT layer_index)::INTEGER AS layers, sum(size)::BIGINT AS parameters
FROM p GROUP BY model"""

WEIGHTS_ROUNDTRIP_SQL = """
WITH p AS (SELECT model, layer_index, param, any_value(layer) AS layer, any_value(activation) AS activation,
                  any_value(shape) AS shape, flatten(list(data ORDER BY chunk)) AS "values",
                  sum(len(data)) = list_reduce(list_transform(any_value(shape), lambda x: x::BIGINT), lambda a, b: a * b)
                    AND min(chunk) = 0 AND max(chunk) = count(*) - 1 AS complete
           FROM model_weights GROUP BY model, layer_index, param),
m AS (SELECT model FROM p GROUP BY model HAVING bool_and(complete))
SELECT model, layer_index, layer, activation, param, shape, "values" FROM p WHERE model IN (SELECT model FROM m)"""
