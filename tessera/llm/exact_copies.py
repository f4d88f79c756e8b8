"""Exact de-duplication with a separate path for very frequent texts.

Two texts are equal when they are identical without ASCII white space.  A
Misra-Gries summary finds the digests that many rows share.  The row that stays
of each of them is worked out first and broadcast, so the other copies go away
where they are read.  The remaining digests have few rows each and take an
ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import store, without_white_space

# Counters of the Misra-Gries summary, which bound the broadcast: every digest
# with more than 2 / (CAPACITY + 1) of the rows is found, and at most CAPACITY are.
CAPACITY = 2_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as lowercase hex."""
    return F.sha2(without_white_space(text), 256)


def misra_gries(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: at most ``capacity`` frequent values of the first column.

    A returned count is below the true one by at most rows / (capacity + 1).
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: Counter[str] = Counter()
        for batch in batches:
            counters.update(batch.column(0).to_pylist())
            if len(counters) > capacity:
                counts = np.fromiter(counters.values(), np.int64, len(counters))
                excess = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
                counters = Counter({value: n - excess for value, n in counters.items() if n > excess})
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counters.keys(), pa.string()), "count": pa.array(counters.values(), pa.int64())})

    return summarize


def frequent_digests(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Digests of ``rows`` that many rows share: at most ``capacity``, by construction."""
    summaries = rows.select("digest").mapInArrow(misra_gries(capacity), "digest string, count long")
    least = max(1.0, rows.count() / (capacity + 1))
    return summaries.groupBy("digest").agg(F.sum("count").alias("count")).filter(F.col("count") > least).select("digest")


def _best_first() -> list[Column]:
    return [F.col("n_chars").desc(), F.col("id").asc_nulls_last(), F.col("row").asc()]


def _frequent_winners(rows: DataFrame, capacity: int) -> DataFrame:
    """The row that stays and the number of rows, for each frequent digest."""
    copies = rows.join(F.broadcast(frequent_digests(rows, capacity)), "digest", "left_semi")
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row")
    return copies.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One stored row per document: its id, digest, length and a row number."""
    return store(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row")), "exact-copies")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Decide for every row whether it stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``.  Of equal texts the
    longest original stays, then the smallest id; a null id comes last, and of
    rows that repeat in full exactly one stays.  Null texts count as empty.
    """
    rows = _digests(docs, id_col, text_col)
    winners = store(_frequent_winners(rows, capacity), "exact-copies-frequent")
    common = rows.join(F.broadcast(winners), "digest").select(
        "id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    first = group.orderBy(*_best_first())
    rare = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .select("id", F.first("id").over(first).alias("keep_id"), F.count("*").over(group).alias("group_size"),
                    (F.row_number().over(first) == 1).alias("kept"), "digest"))
    return common.unionByName(rare).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      capacity: int = CAPACITY) -> DataFrame:
    """``docs`` with one row of each group of equal texts, and all its columns.

    The row that stays is the one :func:`exact_copies` names.  Copies of frequent
    texts are dropped in the scan; whole rows are shuffled once, by digest.
    """
    winners = store(_frequent_winners(_digests(docs, id_col, text_col), capacity), "exact-copies-frequent")
    best = winners.select("digest", F.col("best.id").alias("best_id"), (-F.col("best.shorter")).alias("best_chars"),
                          F.lit(True).alias("frequent"))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"), F.lit(0).alias("row"))
    left = rows.join(F.broadcast(best), "digest", "left").filter(
        F.col("frequent").isNull() | (F.col("id").eqNullSafe(F.col("best_id")) & (F.col("n_chars") == F.col("best_chars"))))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(*_best_first()))
    return left.withColumn("rank", rank).filter("rank = 1").select("doc.*")
