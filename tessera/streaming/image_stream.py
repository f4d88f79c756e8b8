"""Picture checks and head scores as pictures and feature maps arrive.

Both streams are stateless per row: each picture (or map) is judged once, on
arrival, independently of the others.  Picture checks go to a file sink, whose
commit log hides partial output.  Scores of maps are written batch by batch, each
batch to its own folder, which is replaced if the batch is repeated after a stop.
Either way a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.operators.dense_heads import prepare_heads, score_maps
from tessera.operators.features import HEAD_FOR_EXTRACTOR
from tessera.operators.images import shape_check

TENSOR = T.StructType([
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.ArrayType(T.FloatType())),
])

IMAGES_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("uri", T.StringType()),
    T.StructField("layout", T.StringType()), T.StructField("tensor", TENSOR),
    T.StructField("captured_at", T.TimestampType()),
])

FEATURE_MAPS_SCHEMA = T.StructType([
    T.StructField("map_id", T.LongType()), T.StructField("image_id", T.LongType()),
    T.StructField("extractor", T.StringType()), T.StructField("tensor", TENSOR),
])


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_shape_checks(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_trigger: int = 1, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    pictures = (spark.readStream.schema(IMAGES_SCHEMA)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(source))
    writer = shape_check(pictures).writeStream.format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now, processing_time)


def start_head_scores(spark: SparkSession, source: str, weights: DataFrame, checkpoint: str,
                      sink: str, files_per_trigger: int = 1, available_now: bool = True,
                      processing_time: str | None = None,
                      heads: dict[str, str] = HEAD_FOR_EXTRACTOR) -> StreamingQuery:
    """Score arriving feature maps; the heads are read once from ``weights``."""
    maps = (spark.readStream.schema(FEATURE_MAPS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))

    prepared = prepare_heads(weights, heads)

    def score(batch: DataFrame, batch_id: int) -> None:
        score_maps(batch, prepared).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _start(maps.writeStream.foreachBatch(score), checkpoint, available_now, processing_time)


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that a stream of this module has written to ``sink``."""
    return spark.read.parquet(sink).drop("batch")
