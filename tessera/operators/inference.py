"""Batch scoring and feature extraction over image tables.

Spark spreads the pictures over tasks; each task runs the NumPy forward pass
of :mod:`tessera.operators.networks` on its Arrow batches (capped in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``).  Weights are either
generated from a seed inside each Python worker, once, or come from a weight
table: broadcast when its declared size is within a limit, otherwise written
to shared storage by Spark and read by each worker.

Scoring is compute-bound (billions of multiply-adds per picture).  A table
stored in a few large row groups would be scored by a few tasks, so such a
table is first spread round-robin over twice the cluster's cores; moving one
picture costs far less than scoring it.  A large table keeps its scan
partitions and is never shuffled.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.networks import NETWORKS, Net, Params
from tessera.session import scratch_path
from tessera.sources.weights import assemble, parameter_counts

PICTURES_AT_ONCE = 8  # results that a task holds before it hands them on

_WORKER_PARAMS: dict[tuple, Params] = {}

FEATURES_SCHEMA = "image_id long, height int, width int, channels int, features array<float>"
SCORES_SCHEMA = "image_id long, probability array<double>"


def table_parameters(weights: DataFrame, network: str, max_values: int = 40_000_000) -> dict:
    """{(layer, param): array} of one network from a weight table, size checked first."""
    rows = weights.where(F.col("model") == network)
    declared = parameter_counts(rows).agg(F.sum("parameters")).first()[0] or 0
    if declared > max_values:
        raise ValueError(f"{network}: {declared} stored parameters exceed the broadcast limit "
                         f"of {max_values}")
    out = {}
    for r in assemble(rows).collect():
        out[(r["layer"], r["param"])] = np.asarray(r["values"], np.float32).reshape(tuple(r["shape"]))
    return out


def read_parameters(path: str) -> dict:
    """{(layer, param): array} read inside a task from weight rows stored at ``path``."""
    import pyarrow.dataset as pads
    local = path[len("file:"):] if path.startswith("file:") else path
    table = pads.dataset(local, format="parquet").to_table(
        columns=["layer", "param", "shape", "chunk", "data"]).to_pandas()
    out = {}
    for (layer, param), part in table.groupby(["layer", "param"]):
        part = part.drop_duplicates("chunk").sort_values("chunk")
        values = np.concatenate([np.asarray(d, np.float32) for d in part["data"]])
        out[(layer, param)] = values.reshape(tuple(part["shape"].iloc[0]))
    return out


def _params(network: str, seed: int, source) -> Params:
    """Parameters for this worker, made or loaded once and kept for later tasks."""
    kind, value, key = source
    cache_key = (network, seed, key)
    if cache_key not in _WORKER_PARAMS:
        if kind == "seed":
            _WORKER_PARAMS[cache_key] = Params(seed=seed)
        elif kind == "broadcast":
            _WORKER_PARAMS[cache_key] = Params(table=value.value)
        else:
            _WORKER_PARAMS[cache_key] = Params(table=read_parameters(value))
    return _WORKER_PARAMS[cache_key]


def _weight_source(weights: DataFrame | None, network: str, broadcast_limit: int):
    """How tasks get the weights: a seed, a broadcast, or rows on shared storage.

    Weight tables up to ``broadcast_limit`` declared values are collected and
    broadcast.  Larger ones are written by Spark under the checkpoint root and
    each Python worker reads them from there, so they never pass through the
    driver.
    """
    if weights is None:
        return ("seed", None, None)
    spark = weights.sparkSession
    rows = weights.where(F.col("model") == network)
    declared = parameter_counts(rows).agg(F.sum("parameters")).first()[0] or 0
    key = uuid.uuid4().hex
    if declared <= broadcast_limit:
        return ("broadcast", spark.sparkContext.broadcast(
            table_parameters(weights, network, broadcast_limit)), key)
    path = scratch_path(spark, f"{network}_weights")
    rows.write.mode("overwrite").parquet(path)
    return ("storage", path, key)


def _spread(images: DataFrame) -> DataFrame:
    """Enough partitions to keep every core busy.

    A large table already arrives in many scan partitions and is left as it
    is; only a table read as a few large row groups is spread round-robin.
    """
    target = images.sparkSession.sparkContext.defaultParallelism * 2
    if images.rdd.getNumPartitions() >= target:
        return images
    return images.repartition(target)


def _tensor_columns(images: DataFrame) -> DataFrame:
    t = F.col("tensor")
    return images.select("image_id", t["height"].alias("height"), t["width"].alias("width"),
                         t["channels"].alias("channels"), t["data"].alias("data"))


def run_network(images: DataFrame, network: str, include_top: bool, classes: int = 1000,
                seed: int = 0, weights: DataFrame | None = None,
                pooling: str | None = None, broadcast_limit: int = 40_000_000) -> DataFrame:
    """Forward pass of ``network`` over prepared channels-last pictures.

    With ``include_top`` returns (image_id, probability); otherwise
    (image_id, height, width, channels, features) with the last feature map,
    or its per-channel "avg" or "max" when ``pooling`` is given.
    """
    if network not in NETWORKS:
        raise ValueError(f"unknown network {network!r}")
    if pooling not in (None, "avg", "max"):
        raise ValueError(f"pooling must be None, 'avg' or 'max', got {pooling!r}")
    source = _weight_source(weights, network, broadcast_limit)
    forward = NETWORKS[network]
    schema = SCORES_SCHEMA if include_top else FEATURES_SCHEMA
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = ([pa.int64(), pa.list_(pa.float64())] if include_top
             else [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.float32())])

    def run(batches):
        net = Net(_params(network, seed, source))
        for batch in batches:
            for start in range(0, batch.num_rows, PICTURES_AT_ONCE):
                out = []
                for image_id, height, width, channels, data in zip(*batch.slice(start, PICTURES_AT_ONCE).columns, strict=True):
                    x = data.values.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
                    y = forward(net, x.reshape(height.as_py(), width.as_py(), channels.as_py()), include_top, classes)
                    if include_top:
                        out.append((image_id, y.astype(np.float64)))
                    elif pooling is None:
                        out.append((image_id, *y.shape, y.reshape(-1)))
                    else:
                        v = y.mean(axis=(0, 1)) if pooling == "avg" else y.max(axis=(0, 1))
                        out.append((image_id, 1, 1, y.shape[2], v.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 names=names)
            del batch  # before the next one is read

    return _spread(_tensor_columns(images)).mapInArrow(run, schema)
