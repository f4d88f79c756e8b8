"""Records that tie a folder of stored output to the exact input it came from.

A record is one small hidden file inside the output folder, which readers of the
folder skip.  Replacing the output removes it, and it is written only after the
output is whole, so a folder with a record holds the complete result of one run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import hadoop_fs

RECORD_NAME = "_made_from.json"


def content_key(rows: DataFrame) -> str:
    """A key of the rows of ``rows``: equal for equal rows in any order and partitioning.

    It holds the number of rows and the sums of two 64-bit hashes of each row, which
    tasks add up before anything is shuffled.  A repeated row changes the key.
    """
    # A null leaves a hash as it is, so each column also says whether it is null.
    values = [v for c in rows.columns for v in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return ".".join(str(v or 0) for v in rows.agg(F.count(F.lit(1)), *sums).first())


def write_record(spark: SparkSession, folder: str, source: str) -> str:
    """Record that the whole output in ``folder`` came from ``source``; returns the new run's id."""
    run = uuid.uuid4().hex
    fs, path = hadoop_fs(spark, f"{folder}/{RECORD_NAME}")
    out = fs.create(path, True)
    try:
        out.writeBytes(json.dumps({"run": run, "source": source}))
    finally:
        out.close()
    return run


def run_from(spark: SparkSession, folder: str, source: str) -> str | None:
    """Id of the run that made the output in ``folder`` from ``source``.

    None if the output is missing, unfinished or came from another input.
    """
    fs, path = hadoop_fs(spark, f"{folder}/{RECORD_NAME}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        record = json.loads(text)
    except ValueError:  # the writer was stopped halfway
        return None
    return record["run"] if record["source"] == source else None
