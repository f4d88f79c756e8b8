"""Stored feature maps scored by stored dense layers of any size.

Each layer is a matrix product in blocks.  Stored kernel chunks are cut into
tiles of at most ``TILE`` rows and columns, with the bias as row 0, and maps are
packed into blocks of as many columns as a tile has rows.  Blocks meet tiles in
an ordinary join, so Spark broadcasts the tiles while they are small, by its own
measure, and shuffles both sides otherwise.  No task holds a whole kernel, and
nothing but the layers' names and shapes reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.features import HEAD_FOR_EXTRACTOR, readable_maps
from tessera.session import scratch_path
from tessera.sources.weights import PARAM_KEY, parameter_check

TILE = 512  # rows and columns of a kernel tile, and maps in a block: at most 2 MB each

ACTIVATIONS = {
    "linear": lambda z: z,
    "relu": lambda z: F.transform(z, lambda v: F.greatest(v, F.lit(0.0))),
    "sigmoid": lambda z: F.transform(z, lambda v: 1.0 / (1.0 + F.exp(-v))),
    "softmax": lambda z: _softmax(z),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _softmax(z: Column) -> Column:
    def shares(powers: Column) -> Column:
        return _once(F.aggregate(powers, F.lit(0.0), lambda a, b: a + b),
                     lambda total: F.transform(powers, lambda v: v / total))

    return _once(z, lambda z: _once(F.array_max(z), lambda top: _once(
        F.transform(z, lambda v: F.exp(v - top)), shares)))


def kernel_tiles(weights: DataFrame) -> DataFrame:
    """(model, layer_index, band, panel, tile): each layer's bias and kernel, cut into tiles.

    Row 0 is the bias and row i + 1 the kernel's row i.  ``band`` numbers the tile's
    rows, ``panel`` its columns, and ``tile`` holds its values row by row.  Repeated
    chunks are used once.
    """
    sizes = weights.select(*PARAM_KEY, "chunk", F.size("data").alias("n")).distinct()
    before = Window.partitionBy(*PARAM_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*PARAM_KEY, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    chunks = (weights.join(starts, [*PARAM_KEY, "chunk"]).where(F.size("data") > 0)
              .withColumn("k", F.element_at("shape", -1).cast("long"))
              .withColumn("start", F.expr("start + if(param = 'bias', 0, k)"))
              .withColumn("stop", F.col("start") + F.size("data"))
              .withColumn("panels", F.expr(f"(k + {TILE - 1}) div {TILE}")))

    def piece_at(position: str) -> str:
        return f"({position} div k) * panels + ({position} % k) div {TILE}"

    pieces = (chunks.select("*", F.explode(F.expr(
                  f"sequence({piece_at('start')}, {piece_at('(stop - 1)')})")).alias("piece"))
              .withColumn("row", F.expr("piece div panels")).withColumn("panel", F.expr("piece % panels"))
              .withColumn("lo", F.expr(f"greatest(start, row * k + panel * {TILE})"))
              .withColumn("hi", F.expr(f"least(stop, row * k + least(k, (panel + 1) * {TILE}))")))
    values = F.expr("slice(data, int(lo - start + 1), int(hi - lo))")
    return (pieces.groupBy("model", "layer_index", F.expr(f"row div {TILE}").alias("band"), "panel")
            .agg(F.array_sort(F.collect_set(F.struct("lo", values.alias("values")))).alias("pieces"))
            .select("model", "layer_index", "band", "panel",
                    F.flatten(F.transform("pieces", lambda p: p["values"])).alias("tile")))


def _pack(widths: dict[str, int]):
    """Turn rows (map_id, model, x) into blocks (model, band, ids, x) that fit the tiles."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for model, rows in pdf.groupby("model"):
                if (rows["x"].str.len() != widths[model]).any():
                    raise ValueError(f"{model} takes {widths[model]} values a map")
                for at in range(0, len(rows), TILE):
                    part = rows.iloc[at:at + TILE]
                    x = np.column_stack([np.ones(len(part)), np.stack(part["x"]).astype(np.float64)])
                    for band, col in enumerate(range(0, x.shape[1], TILE)):
                        yield pd.DataFrame({"model": [model], "band": [band],
                                            "ids": [part["map_id"].to_numpy()],
                                            "x": [x[:, col:col + TILE].ravel()]})
    return run


def _multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Multiply each block by the tile beside it: one partial vector for each map."""
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            x = r.x.reshape(len(r.ids), -1)
            yield pd.DataFrame({"map_id": r.ids, "model": r.model, "panel": r.panel,
                                "part": list(x @ r.tile.reshape(x.shape[1], -1))})


def _described_layers(weights: DataFrame) -> list[dict[str, tuple[str, int]]]:
    """For each layer index, every model's activation and number of inputs there."""
    broken = parameter_check(weights).where(~F.col("complete")).limit(5).collect()
    if broken:
        raise ValueError("heads with missing chunks: " + ", ".join(
            f"{r['model']}/{r['layer_index']}/{r['param']}" for r in broken))
    found = (weights.where(F.col("param") == "kernel")
             .select("model", "layer_index", "activation", F.get("shape", 0).alias("d")).distinct().collect())
    unknown = {r["activation"] for r in found} - set(ACTIVATIONS)
    if unknown:
        raise ValueError(f"unknown activations: {sorted(unknown)}")
    return [{r["model"]: (r["activation"], r["d"]) for r in found if r["layer_index"] == i}
            for i in sorted({r["layer_index"] for r in found})]


@dataclass(frozen=True)
class DenseHeads:
    """Heads ready to score any number of tables or stream batches; see :func:`prepare_heads`."""

    models: dict[str, str]
    layers: list[dict[str, tuple[str, int]]]
    tiles: DataFrame


def prepare_heads(weights: DataFrame, heads: dict[str, str] = HEAD_FOR_EXTRACTOR) -> DenseHeads:
    """Check the heads that ``heads`` names for each extractor, and store their kernels as tiles.

    The tiles are written once below the session's checkpoint folder, so that every
    layer and every batch reads them as they are.
    """
    weights = weights.where(F.col("model").isin(sorted(set(heads.values()))))
    layers = _described_layers(weights)
    path = scratch_path(weights.sparkSession, "kernel_tiles")
    kernel_tiles(weights).write.parquet(path)
    return DenseHeads(heads, layers, weights.sparkSession.read.parquet(path))


def score_heads(maps: DataFrame, weights: DataFrame,
                heads: dict[str, str] = HEAD_FOR_EXTRACTOR) -> DataFrame:
    """(map_id, model, probability): stored maps rescored by stored dense heads.

    ``heads`` names the model for each extractor's maps.  Models may differ in
    depth and activations.  Unreadable maps and other extractors' maps are left out;
    a null among a map's values makes its probabilities NaN.  ``map_id`` is unique.
    """
    return score_maps(maps, prepare_heads(weights, heads))


def score_maps(maps: DataFrame, heads: DenseHeads) -> DataFrame:
    """As :func:`score_heads`, with heads that are already prepared."""
    head_of = F.create_map(*[F.lit(v) for pair in heads.models.items() for v in pair])
    x = (readable_maps(maps).where(F.col("extractor").isin(list(heads.models)))
         .select("map_id", F.element_at(head_of, F.col("extractor")).alias("model"),
                 F.col("tensor.data").cast("array<double>").alias("x")))
    finished = []
    for index, layer in enumerate(heads.layers):
        if index:
            finished.append(x.where(~F.col("model").isin(list(layer))))
        blocks = (x.where(F.col("model").isin(list(layer)))
                  .mapInPandas(_pack({m: d for m, (_, d) in layer.items()}),
                               "model string, band long, ids array<long>, x array<double>"))
        parts = (blocks.join(heads.tiles.where(F.col("layer_index") == index), ["model", "band"])
                 .select("model", "panel", "ids", "x", "tile")
                 .mapInPandas(_multiply, "map_id long, model string, panel long, part array<double>"))
        # One shuffle by map serves both the sums over bands and the joining of panels.
        z = (parts.repartition("map_id", "model").groupBy("map_id", "model", "panel")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("z"))
             .groupBy("map_id", "model").agg(F.array_sort(F.collect_list(F.struct("panel", "z"))).alias("z"))
             .withColumn("z", F.flatten(F.transform("z", lambda p: p["z"]))))
        activated = F.coalesce(*[F.when(F.col("model") == m, ACTIVATIONS[a](F.col("z")))
                                 for m, (a, _) in sorted(layer.items())])
        x = z.select("map_id", "model", activated.alias("x"))
    for done in finished:
        x = x.unionByName(done)
    return x.withColumnRenamed("x", "probability")
