"""Queries over stored term lines and the stored jobs, as functions of (spark, tables_dir).

Jobs that store output write below a fresh folder under the session's
checkpoint root (``spark.checkpoint.dir``), one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.text import term_counts
from tessera.plans import text_jobs as jobs
from tessera.plans.corpus_queries import load_corpus, table_path
from tessera.session import scratch_path
from tessera.sources import term_lines as tl

MERGE_CUTOFF = "2026-06-01 00:00:00"


def _count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.read_term_line_table(spark, table_path(tables_dir, "count_lines"))


def _frequency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.read_term_line_table(spark, table_path(tables_dir, "frequency_lines"))


def stored_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.read_term_counts(_count_lines(spark, tables_dir))


def stored_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.read_term_frequencies(_frequency_lines(spark, tables_dir))


def count_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected count lines, written to a quarantine table and read back from it."""
    _, rejected = tl.validate_lines(_count_lines(spark, tables_dir), "counts")
    target = scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def frequency_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected frequency lines, written to a quarantine table and read back from it."""
    _, rejected = tl.validate_lines(_frequency_lines(spark, tables_dir), "frequencies")
    target = scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_term_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.term_count_job(spark, [table_path(tables_dir, "corpus_lines")],
                               scratch_path(spark, "term_count_job"))


def run_term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "term_frequency_job")
    return jobs.term_frequency_job(spark, [table_path(tables_dir, "count_lines")],
                                   f"{work}/frequencies", f"{work}/quarantine")


def run_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "tfidf_job")
    return jobs.tfidf_job(spark, [table_path(tables_dir, "frequency_lines")],
                          f"{work}/scores", f"{work}/quarantine")


def run_tfidf_three_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tfidf_three_stage(spark, [table_path(tables_dir, "corpus_lines")],
                                  scratch_path(spark, "tfidf_three_stage"))


def run_resume_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.resume_from_counts(spark, [table_path(tables_dir, "count_lines")],
                                   scratch_path(spark, "resume_from_counts"))


def run_tfidf_from_stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tfidf_from_stored_counts(spark, [table_path(tables_dir, "count_lines")],
                                         scratch_path(spark, "quarantine"))


def run_write_term_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = term_counts(load_corpus(spark, tables_dir))
    return jobs.write_term_table(spark, counts, scratch_path(spark, "term_table"),
                                 [table_path(tables_dir, "corpus_lines")])


def run_term_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.incremental_term_counts(spark, [table_path(tables_dir, "corpus_lines")],
                                        scratch_path(spark, "term_count_table"),
                                        MERGE_CUTOFF, merges=1)
