"""A store of term counts that a stream adds to and that stays quick to read.

Below one root folder lie

- ``data/``: folders of rows ``(doc_id, term, n, batch)``, never changed once written,
- ``versions/``: small files, each listing the data folders that make up the store
  after one change; the one with the highest number holds now,
- ``readers/``: one small file for each open reader, listing the folders it needs.

A (doc_id, term) pair's count is the one of its latest batch.  Whenever
``fan_in`` folders of one level have gathered, they are merged into one folder of
the next level.  So a reader opens few folders however many batches arrived, and
a row is rewritten about once a level.

One process writes; any number may read meanwhile.  A merged folder is removed
once no open reader needs it, and only by the :class:`CountStore` that wrote it:
folders left by a run that stopped are no longer read, but stay on disk.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import hadoop_fs, read_text_file, write_text_file

COUNTS_SCHEMA = "doc_id string, term string, n long, batch long"


def latest_counts(rows: DataFrame) -> DataFrame:
    """(doc_id, term, n, batch): each pair's row of the latest batch.

    Both results are plain numbers, so Spark hashes the pairs instead of sorting them.
    """
    return rows.groupBy("doc_id", "term").agg(F.max_by("n", "batch").alias("n"), F.max("batch").alias("batch"))


class OpenCounts:
    """The counts as they stood when this reader opened, until it is closed."""

    def __init__(self, store: CountStore):
        self._spark = store.spark
        self._file = f"{store.root}/readers/{uuid.uuid4().hex}.json"
        # An unlisted reader may need any folder, so it holds up all removal until it has chosen.
        write_text_file(self._spark, self._file, json.dumps(None))
        self._folders = [f["path"] for f in store.folders()]
        write_text_file(self._spark, self._file, json.dumps(self._folders))

    def counts(self) -> DataFrame:
        """(doc_id, term, n); ``term`` is null on a document's line count."""
        if not self._folders:
            return self._spark.createDataFrame([], COUNTS_SCHEMA).drop("batch")
        return latest_counts(self._spark.read.schema(COUNTS_SCHEMA).parquet(*self._folders)).drop("batch")

    def close(self) -> None:
        """Let go of the folders; DataFrames of this reader can't be run afterwards."""
        fs, path = hadoop_fs(self._spark, self._file)
        fs.delete(path, False)

    def __enter__(self) -> OpenCounts:
        return self

    def __exit__(self, *_) -> None:
        self.close()


class CountStore:
    def __init__(self, spark: SparkSession, root: str, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.root, self.fan_in = spark, root.rstrip("/"), fan_in
        self._written: set[str] = set()

    def _names(self, folder: str) -> list[str]:
        fs, path = hadoop_fs(self.spark, f"{self.root}/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def folders(self) -> list[dict]:
        """The data folders that hold the current counts: path, level and last batch of each."""
        versions = self._names("versions")
        return json.loads(read_text_file(self.spark, f"{self.root}/versions/{versions[-1]}")) if versions else []

    def _publish(self, folders: list[dict]) -> None:
        versions = self._names("versions")
        number = int(versions[-1].split(".")[0]) + 1 if versions else 0
        write_text_file(self.spark, f"{self.root}/versions/{number:012d}.json", json.dumps(folders))

    def _write(self, rows: DataFrame, level: int, batch: int) -> dict:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        self._written.add(path)
        rows.select("doc_id", "term", "n", F.col("batch").cast("long")).write.parquet(path)
        return {"path": path, "level": level, "batch": batch}

    def add(self, counts: DataFrame, batch: int) -> None:
        """Add the changed counts of one batch; a batch added again takes its own place."""
        new = self._write(counts.withColumn("batch", F.lit(batch)), 0, batch)
        self._publish([f for f in self.folders() if (f["level"], f["batch"]) != (0, batch)] + [new])
        level = 0
        while len(full := [f for f in self.folders() if f["level"] == level]) >= self.fan_in:
            self._merge(full, level + 1)
            level += 1
        if level:
            self.remove_unused()

    def _merge(self, old: list[dict], level: int) -> None:
        rows = self.spark.read.schema(COUNTS_SCHEMA).parquet(*[f["path"] for f in old])
        merged = self._write(latest_counts(rows), level, max(f["batch"] for f in old))
        self._publish([f for f in self.folders() if f not in old] + [merged])

    def merge_all(self) -> None:
        """Merge the whole store into one folder, and remove what no reader needs."""
        old = self.folders()
        if len(old) > 1:
            self._merge(old, max(f["level"] for f in old) + 1)
        self.remove_unused()

    def open(self) -> OpenCounts:
        return OpenCounts(self)

    def remove_unused(self) -> list[str]:
        """Remove this object's own merged folders that no open reader needs; returns them."""
        needed = {f["path"] for f in self.folders()}
        for name in self._names("readers"):
            held = read_text_file(self.spark, f"{self.root}/readers/{name}", missing="[]")
            if held == "null":
                return []
            needed.update(json.loads(held))
        unused = sorted(self._written - needed)
        for path in unused:
            fs, hpath = hadoop_fs(self.spark, path)
            fs.delete(hpath, True)
            self._written.discard(path)
        return unused
