"""From raw documents to a mixed and encoded training set.

``run`` applies the stages in turn; each one's output is stored and read again by
the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, exact_copies, near_copies, source_mix, toxicity
from tessera.llm.corpus_jobs import toxicity_model
from tessera.llm.texts import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores below the toxicity threshold."""
    score = "_".join(["score", *docs.columns])  # no column has this name
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, spark, sf_dir), output_col=score)
    return scored.filter(F.col(f"`{score}`") < toxicity.THRESHOLD).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicate texts."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights, in training order."""
    return source_mix.mix_documents(docs)


def stored_position(docs: DataFrame) -> Column:
    """A number that ascends in the order in which the rows of ``docs`` were written.

    Files are read again in another order, so it comes from the number that Spark gives
    each file of a sorted table, and from a row's place in the file.  Rows that aren't
    read from files are numbered as they come.
    """
    place = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long") * 2**33 + F.col("_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return place


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; ascending ``position`` is the order of training."""
    return byte_pairs.encode_texts(docs.withColumn("position", stored_position(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
