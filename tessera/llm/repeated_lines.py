"""Removal of lines that many documents repeat.

Lines are compared by 128-bit hashes.  Those found in many documents go into
shards, each a minimal perfect hash function over its lines with arrays of
fingerprints, document counts and keepers behind it.  Documents look their lines up
in these arrays, so neither lines nor texts are shuffled to one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_copies import mix
from tessera.llm.texts import WHITE_SPACE, store
from tessera.session import scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1_000_000


def line_hashes(lines: list[str], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the lines of at least ``min_chars`` characters.

    White space at both ends and the case of A to Z don't count.  ``hashes`` has two
    unsigned 64-bit columns.
    """
    places, found = [], []
    for n, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(WHITE_SPACE)
            if len(key) >= min_chars:
                places.append(n)
                found.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()))
    return np.array(places, np.int64), np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


@dataclass
class LineIndex:
    """A minimal perfect hash function over lines, with arrays in its order.

    Level after level, lines that alone fall on a slot take it and the others go on
    to the next level.  A line's index is the number of taken slots before its own.
    """

    sizes: np.ndarray       # slots of each level
    bits: np.ndarray        # taken slots, 64 to a word
    ranks: np.ndarray       # taken slots before each word
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @staticmethod
    def _slot(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(hashes[:, 0], level) ^ hashes[:, 1], level) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        """Index distinct ``hashes``."""
        sizes, taken, slots, left, start = [], [], np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        while len(left):
            size = -(-len(left) * 2 // 64) * 64
            slot = cls._slot(hashes[left], len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            own = alone[slot]
            slots[left[own]] = start + slot[own]
            sizes.append(size)
            taken.append(alone)
            left, start = left[~own], start + size
        flags = np.concatenate(taken) if taken else np.zeros(0, bool)
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])[:-1].astype(np.int64)
        order = np.argsort(slots)
        return cls(np.array(sizes, np.int64), bits, ranks, hashes[order, 1], counts[order].astype(np.int32), keepers[order])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each line, or -1 if it isn't one of the indexed."""
        out, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slot = start + self._slot(hashes[left], level, size)
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            index = self.ranks[word[hit]] + np.bitwise_count(below)
            same = self.fingerprints[index] == hashes[left[hit], 1]
            out[left[hit][same]] = index[same]
            left, start = left[~hit], start + size
        return out

    _TYPES = {"sizes": np.int64, "bits": np.uint64, "ranks": np.int64, "fingerprints": np.uint64, "counts": np.int32, "keepers": np.int64}

    def write(self, filesystem: fs.FileSystem, path: str) -> None:
        arrays = [pa.array([np.ascontiguousarray(getattr(self, name)).tobytes()], pa.large_binary()) for name in self._TYPES]
        batch = pa.RecordBatch.from_arrays(arrays, names=list(self._TYPES))
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)

    @classmethod
    def read(cls, uri: str) -> LineIndex:
        """Map the arrays into memory where the file system allows it."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(filesystem, fs.LocalFileSystem) else filesystem.open_input_file(path)
        batch = pa.ipc.open_file(source).get_batch(0)
        return cls(*(np.frombuffer(batch.column(k)[0].as_buffer(), kind) for k, kind in enumerate(cls._TYPES.values())))


def _lines_of(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: the distinct long lines of each document, as hashes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], [np.zeros((0, 2), np.uint64)]
            for n, text in enumerate(batch.column(1).to_pylist()):
                _, hashes = line_hashes((text or "").split("\n"), min_chars)
                if len(hashes) > 1:
                    hashes = np.unique(hashes, axis=0)
                owners.append(np.full(len(hashes), n))
                found.append(hashes)
            hashes = np.concatenate(found).view(np.int64)
            owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()), batch.column(0).take(pa.array(owner, pa.int64()))], names=["a", "b", "id"])

    return task


def index_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES) -> list[str]:
    """Index the lines of at least ``min_chars`` characters found in at least ``min_documents`` documents.

    Returns the files of the shards; a line belongs to shard (first hash mod number
    of shards).  The keeper of a line is the largest document id that holds it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = rows.mapInArrow(_lines_of(min_chars), "a long, b long, id long")
    common = store(lines.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).filter(F.col("n") >= min_documents),
                   "repeated-lines")
    shards = max(1, -(-common.count() // shard_lines))
    target = scratch_path(spark, "line-index")

    def build(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        index = LineIndex.build(np.column_stack([column("a"), column("b")]).view(np.uint64), column("n"),
                                table.column("keeper").fill_null(np.iinfo(np.int64).min).to_numpy())
        filesystem, base = fs.FileSystem.from_uri(target)
        filesystem.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        index.write(filesystem, f"{base}/{name}")
        return pa.table({"shard": table.column("shard").slice(0, 1), "path": [f"{target}/{name}"]})

    # The hash is unsigned: bring its signed form into range before taking the remainder.
    shard = F.pmod(F.pmod("a", F.lit(shards)) + F.when(F.col("a") < 0, F.lit(2**64 % shards)).otherwise(0), F.lit(shards))
    built = store(common.withColumn("shard", shard.cast("long")).groupBy("shard").applyInArrow(build, "shard long, path string"), "line-shards")
    paths = [""] * shards
    for row in built.collect():  # one row per million lines
        paths[row["shard"]] = row["path"]
    return paths


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """``docs`` without the lines that many documents repeat.

    A line that :func:`index_lines` lists goes from every document but the one with
    the largest id, where all its occurrences stay.  Adds ``n_lines`` (before) and
    ``n_dropped``, in place of columns of these names.  A null or empty text is one
    empty line and comes back empty.  Rows that repeat an id count as documents of
    their own, and keep their lines together.
    """
    paths = index_lines(docs, id_col, text_col, min_chars, min_documents, shard_lines)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[int, LineIndex] = {}
        for batch in batches:
            texts = [(text or "").split("\n") for text in batch.column(2).to_pylist()]
            sizes = np.array([len(x) for x in texts], np.int64)
            flat = [line for text in texts for line in text]
            places, hashes = line_hashes(flat, min_chars)
            owner = np.repeat(np.arange(len(texts)), sizes)[places]
            ids = batch.column(1).fill_null(np.iinfo(np.int64).min).to_numpy()[owner]
            drop = np.zeros(len(flat), bool)
            shard = (hashes[:, 0] % np.uint64(len(paths))).astype(np.int64)
            for k in np.unique(shard).tolist():
                if not paths[k]:
                    continue
                if k not in opened:
                    if len(opened) >= 8:
                        opened.clear()
                    opened[k] = LineIndex.read(paths[k])
                own = np.flatnonzero(shard == k)
                index = opened[k].find(hashes[own])
                other = (index >= 0) & (opened[k].keepers[index] != ids[own])
                drop[places[own[other]]] = True
            ends = np.cumsum(sizes).tolist()
            lost = np.add.reduceat(drop, np.cumsum(sizes) - sizes, dtype=np.int64) if len(texts) else sizes
            kept = ["\n".join(text) if not n else "\n".join(x for x, gone in zip(text, drop[end - len(text):end].tolist(), strict=True) if not gone)
                    for text, n, end in zip(texts, lost.tolist(), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(sizes), pa.array(lost)],
                                             names=["doc", text_col, "n_lines", "n_dropped"])

    added = (text_col, "n_lines", "n_dropped")
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in added])
    rows = docs.select(rest.alias("doc"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("doc").schema.add(text_col, "string").add("n_lines", "long").add("n_dropped", "long")
    columns = [F.col(f"`{c}`") if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c == text_col or c not in added]
    return rows.mapInArrow(task, schema).select(*columns, "n_lines", "n_dropped")
