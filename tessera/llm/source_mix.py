"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes linearly over the training run.  Its
average share, limited by how often a document may repeat, gives the words that
the mix takes from the source.  The integral of the weight gives the words
demanded up to each moment; inverting it turns a document's place in its source
into a position in training, and sorting by position gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import store

MAX_REPEATS = 3
# A source's documents are put in order block by block, so that no task sorts a whole source.
BLOCKS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the ``source`` values in code point order, null last.

    Sources of weight 1 fade out along the run and those of weight 3 fade in:
    ``ramp`` is the relative change of the weight from the middle of the run to its end.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % 3 + 1.0).withColumn("ramp", (F.col("weight") - 2) * 0.5)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per source with ``source_size`` and ``weight``.  The sources
    share the sum of all sizes by weight.  None gives more than ``max_repeats`` times
    its size; what is then left is shared by weight among the others.  Adds ``target``.
    """
    # Every target is min(limit, weight x level).  Sources reach their limit in order of
    # limit / weight, so sums up to each source in that order give the level.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything)
    full_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    limited = sizes.withColumn("limit", F.col("source_size") * max_repeats)
    levels = limited.withColumn("level", (total - full_before) / open_weight)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * open_level)).drop("limit", "level")


def training_moment(words: Column, target: Column, ramp: Column) -> Column:
    """Share of the run after which a source has given ``words`` of its ``target``.

    The source gives target x (1 + ramp x (2t - 1)) words per unit of time at moment
    t, so target x (t + ramp x (t^2 - t)) words until then; this solves it for t.
    """
    share = words / target
    flat = F.abs(ramp) < 1e-9
    root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share)
    return F.when(flat, share).otherwise((root - (1 - ramp)) / (2 * F.when(flat, F.lit(1.0)).otherwise(ramp)))


def _placed(rows: DataFrame, weights, max_repeats: int) -> DataFrame:
    """Add each row's ``source_size``, ``target``, ``ramp`` and ``before``: the words ahead of it in its source.

    ``rows`` has ``source``, ``id`` and ``size`` besides columns that are carried along.
    The order within a source is that of a hash of the id.
    """
    keyed = rows.withColumn("order", F.xxhash64("id", "size")).withColumn("block", F.pmod("order", F.lit(BLOCKS)))
    blocks = store(keyed.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "source-mix-blocks")
    sources = source_targets(weights(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))), max_repeats)
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("block_start", F.coalesce(F.sum("block_size").over(ahead), F.lit(0)))
    named = sources.withColumnRenamed("source", "of")
    # One key for source and block, never null: whole documents then move once for both the sums and the join.
    cell = F.xxhash64("source", "block").alias("cell")
    starts = store(starts.join(named, F.col("source").eqNullSafe(F.col("of"))).select(cell, "block_start", "source_size", "target", "ramp"),
                   "source-mix-starts")
    inside = Window.partitionBy("cell").orderBy("order", "size", "id").rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.select("*", cell).withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return summed.join(starts, "cell").withColumn("before", F.col("block_start") + F.col("inside"))


def _taken(repeat: Column) -> Column:
    """Words that the mix takes from a document's given pass (0, 1, ...)."""
    left = F.round("target").cast("long") - repeat * F.col("source_size") - F.col("before")
    return F.greatest(F.lit(0), F.least(F.col("size"), left))


def in_training_order(reads: DataFrame) -> DataFrame:
    """``reads`` sorted by ``moment``, then ``tie``, with their ``position`` (0, 1, ...) in the whole run.

    Tasks sort one range of moments each; the sizes of the ranges before it give a range's first position.
    """
    keys = ("moment", "tie")
    # The generated number holds the range in its upper bits and the place inside it in the lower 33.
    ranges = reads.repartitionByRange(*keys).sortWithinPartitions(*keys, "row").withColumn("at", F.monotonically_increasing_id())
    ranges = store(ranges.withColumn("range", F.shiftright("at", 33)), "source-mix-order")
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first"))
    inside = F.col("at").bitwiseAND(F.lit(2**33 - 1))
    return ranges.join(F.broadcast(firsts), "range").withColumn("position", F.col("first") + inside).drop("range", "first", "at")


def mix_plan(docs: DataFrame, weights=rotating_weights, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes from every document.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``taken`` (words, repeats counted), ``moments``
    (the shares of the run at which it is read) and ``positions`` (the places of these
    reads in the order of all reads, from 0).  Each source gives its
    rounded target exactly; its last document may be cut short.  A null source is a
    source of its own, and a null text has no words.  ``weights`` adds ``weight`` and
    ``ramp`` (-1 to 1) to one row per source.
    """
    rows = store(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
                 "source-mix-sizes")
    # Ids may repeat, so every row gets a number of its own; storing keeps it.
    placed = store(_placed(rows, weights, max_repeats).withColumn("row", F.monotonically_increasing_id()), "source-mix-places")
    reads = placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).where(_taken(F.col("repeat")) > 0)
    moment = training_moment(F.col("repeat") * F.col("source_size") + F.col("before"), F.col("target"), F.col("ramp"))
    order = in_training_order(reads.select("row", moment.alias("moment"), F.xxhash64("id", "repeat").alias("tie")))
    read = order.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("position", "moment"))).alias("reads"))
    taken = sum((_taken(F.lit(k)) for k in range(max_repeats)), F.lit(0))
    return placed.join(read, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.cast("long").alias("taken"),
        F.coalesce("reads.moment", F.array().cast("array<double>")).alias("moments"),
        F.coalesce("reads.position", F.array().cast("array<bigint>")).alias("positions"))


def mix_documents(docs: DataFrame, weights=rotating_weights, max_repeats: int = MAX_REPEATS, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed training set: ``docs`` repeated or left out, in training order.

    Follows :func:`mix_plan`, with whole documents only: one at the edge of its
    source's target is read if at least half of it lies inside.  Documents without
    words are passed on once.  All columns are kept.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    repeat = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat")
    whole = F.when(F.col("size") == 0, F.col("repeat") == 0).otherwise(2 * _taken(F.col("repeat")) >= F.col("size"))
    start = F.col("repeat") * F.col("source_size") + F.col("before")
    moment = F.when(F.col("target") > 0, training_moment(start, F.col("target"), F.col("ramp"))).otherwise(F.lit(0.0))
    return (_placed(rows, weights, max_repeats).select("*", repeat).filter(whole)
            .select("doc", moment.alias("moment"), F.xxhash64("id", "repeat").alias("tie")).orderBy("moment", "tie").select("doc.*"))
