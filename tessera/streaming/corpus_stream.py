"""Term counts and TF-IDF kept current while text files keep arriving.

The stream reads file lines ``(file_path, line_no, text, modified_at)`` as
files land in a folder.  Late files count like any other: no watermark drops
them.  A line delivered twice, in one micro-batch or across micro-batches,
counts once (streaming de-duplication on (file_path, line_no), its state kept
in the checkpoint).  Counts per (doc_id, term) are a streaming aggregation in
update mode; every micro-batch adds its changed counts to a
:class:`~tessera.streaming.count_store.CountStore`, taking its own place if it is
replayed after a failure, so the counts are exactly-once.  The store merges old
batches, so that reading costs the same however many have arrived.

Every line also adds one row with a null term for its document, so the count
table knows each document even when its lines hold no token; TF-IDF needs
the number of documents.  Weights are derived from the current counts on
read, so every new document revises all idf values without rewriting the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import document_id, file_name, is_hidden, tokenize
from tessera.operators.text import tfidf_weights
from tessera.sources.corpus import CORPUS_LINES_SCHEMA
from tessera.streaming.count_store import CountStore


def line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(CORPUS_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def streaming_counts(lines: DataFrame) -> DataFrame:
    """(doc_id, term, n) updates; term is null on the per-document line count."""
    name = file_name(F.col("file_path"))
    readable = (lines.where(~is_hidden(name)).dropDuplicates(["file_path", "line_no"])
                .select(document_id(name).alias("doc_id"), "text"))
    terms = F.concat(tokenize(F.col("text")), F.array(F.lit(None).cast("string")))
    return (readable.select("doc_id", F.explode(terms).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n")))


def _store(spark: SparkSession, sink: str | CountStore) -> CountStore:
    return sink if isinstance(sink, CountStore) else CountStore(spark, sink)


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state_partitions(writer, spark: SparkSession, partitions: int | None):
    """Start a stateful stream with a chosen number of state partitions, kept in RocksDB.

    The number is taken from the session's shuffle setting when the stream
    first starts and is then fixed in its checkpoint, so it is set here to
    match the cluster (default: its core count) rather than a session-wide
    default sized for batch shuffles.  The de-duplication state grows with
    the corpus, so it is kept in RocksDB (on local disk, backed up to the
    checkpoint) rather than in executor memory.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_term_counts(spark: SparkSession, source: str, checkpoint: str, sink: str | CountStore,
                      files_per_trigger: int = 1, available_now: bool = True,
                      processing_time: str | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start the counting stream from ``source`` into the count store ``sink`` (or the one in that folder)."""
    writer = (streaming_counts(line_stream(spark, source, files_per_trigger)).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_store(spark, sink).add))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(writer, spark, state_partitions)


def current_counts(spark: SparkSession, sink: str | CountStore) -> DataFrame:
    """Latest count of every (doc_id, term), document markers included.

    Run it before the stream merges these batches; ``CountStore.open`` gives a
    reader that keeps its batches for as long as it needs them.
    """
    with _store(spark, sink).open() as reader:
        return reader.counts()


def current_term_counts(spark: SparkSession, sink: str | CountStore) -> DataFrame:
    """(doc_id, term, n) as of the last completed micro-batch."""
    return current_counts(spark, sink).where(F.col("term").isNotNull())


def current_tfidf(spark: SparkSession, sink: str | CountStore) -> DataFrame:
    """(doc_id, term, tfidf) from the current counts, counting every known document."""
    counts = current_counts(spark, sink)
    n_docs = counts.select(F.count_distinct("doc_id")).scalar()
    # Both keys are filtered, as the joins do, so that all branches share one shuffle of the counts.
    terms = counts.where(F.col("doc_id").isNotNull() & F.col("term").isNotNull())
    return tfidf_weights(terms, n_docs, "distinct")


def run_term_counts(spark: SparkSession, source: str, checkpoint: str, sink: str | CountStore,
                    files_per_trigger: int = 1) -> None:
    """Process every file available now, then stop."""
    query = start_term_counts(spark, source, checkpoint, sink, files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
