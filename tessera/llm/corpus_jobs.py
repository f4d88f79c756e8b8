"""The training-text operators as jobs over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads whole tables from
``<tables_dir>/<name>.parquet`` and returns one row per document.  Long values come
back as digests, so that results of different runs can be compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_pairs, byte_tokens, exact_copies, near_copies, repeated_lines, secret_scan, source_mix, token_alignment,
                         token_files, toxicity)
from tessera.llm.texts import store


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.exact_copies(_documents(spark, tables_dir, "doc_id", "text"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as token files, read them back, and list each document's stretch and checksum."""
    shards = token_files.write_token_files(_documents(spark, tables_dir, "doc_id", "text"), token_files.default_tokenizer())
    return token_files.read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_copies.near_copies(_documents(spark, tables_dir, "doc_id", "text")).select("doc_id", "class_id", "class_size", "kept")


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when it is read."""
    return source_mix.mix_plan(_documents(spark, tables_dir, "doc_id", "source", "text"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text and decode its ids again."""
    encoded = byte_pairs.encode_texts(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return byte_pairs.decode_ids(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is(value: str) -> Callable[[Column], Column]:
    return lambda item: item == value


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets stand in each document, with the counts of the three basic kinds."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir, "doc_id", "text"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [F.size(F.filter(F.transform("secrets", lambda s: s["kind"]), _is(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    basic = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents repeat."""
    kept = repeated_lines.drop_repeated_lines(_documents(spark, tables_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the toxicity classifier, never for training it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The classifier, learned from the labels of all documents that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is toxic."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, spark, tables_dir), output_col="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def rank_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text by a file of token ranks and decode its ids again."""
    encoded = byte_tokens.encode_with_ranks(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.crc32("char_starts").alias("char_starts_crc32"), "token_ids")
    return byte_tokens.decode_with_ranks(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "char_starts_crc32")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where two tokenizers cut each text at the same places, and how common the links between their tokens are."""
    aligned = token_alignment.align_tokens(_documents(spark, tables_dir, "doc_id", "text"), *token_alignment.default_paths())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = store(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "token-alignment")
    return token_alignment.link_statistics(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
