"""Corpus queries over a folder of tables, each a function of (spark, tables_dir).

``tables_dir`` holds ``corpus_lines.parquet``: stored file lines
``(file_path, line_no, text, modified_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as ops
from tessera.sources import corpus as src

CORPUS_ROOT = "/data/corpus/"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.readable_lines(src.read_corpus_lines(spark, table_path(tables_dir, "corpus_lines")))


def _visible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.visible_lines(src.read_corpus_lines(spark, table_path(tables_dir, "corpus_lines")))


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.corpus_scan_paths(spark, table_path(tables_dir, "corpus_lines"))


def filtered_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = src.read_corpus_lines(spark, table_path(tables_dir, "corpus_lines"))
    return src.filtered_scan(lines, CORPUS_ROOT, recursive=True, glob="*.txt")


def document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.document_ids(src.read_corpus_lines(spark, table_path(tables_dir, "corpus_lines")))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokens(load_corpus(spark, tables_dir))


def corpus_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_counts(load_corpus(spark, tables_dir))


def corpus_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_frequencies(ops.term_counts(load_corpus(spark, tables_dir)), "distinct")


def corpus_term_frequencies_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_frequencies(ops.term_counts(load_corpus(spark, tables_dir)), "tokens")


def corpus_document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a term, and how many documents there are, do not
    depend on repeated lines, so the lines are read as listed."""
    corpus = _visible(spark, tables_dir)
    return ops.document_frequencies(ops.term_counts(corpus), ops.document_count(corpus))


def _tfidf(spark: SparkSession, tables_dir: str, denominator: str) -> DataFrame:
    """TF-IDF with documents counted over the lines as listed, where repeats change nothing."""
    return ops.tfidf(load_corpus(spark, tables_dir), denominator, ops.document_count(_visible(spark, tables_dir)))


def corpus_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tfidf(spark, tables_dir, "distinct")


def corpus_tfidf_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tfidf(spark, tables_dir, "tokens")


def corpus_tfidf_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tfidf_compat(load_corpus(spark, tables_dir), n_docs=4)


def corpus_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_terms(_tfidf(spark, tables_dir, "distinct"), k=5)


def corpus_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_totals(ops.term_counts(load_corpus(spark, tables_dir)))


def corpus_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_profile(load_corpus(spark, tables_dir))


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.corpus_statistics(load_corpus(spark, tables_dir))


def corpus_approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines add no new term, so the sketch reads the lines as listed."""
    return ops.approx_distinct_terms(_visible(spark, tables_dir))


def corpus_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines change no document frequency, so the lines are read as listed."""
    return ops.frequent_terms(_visible(spark, tables_dir), 0.01)


def corpus_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_length_quantiles(load_corpus(spark, tables_dir))
