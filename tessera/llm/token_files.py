"""Token ids in Arrow files of equal-length sequences.

Every shard is a pair of Arrow files.  ``sequences`` holds record batches of two
fixed-size-list columns, ``input_ids`` (16 bits each if the vocabulary fits) and
``mask`` (false for the padding after the shard's last id).  Every batch but the last has the same number of
rows, so sequence ``i`` is found by division and read from a memory map without a
copy.  ``documents`` says which stretch of the shard's ids each document takes.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.texts import bounded, ragged_take, split_words, store
from tessera.session import scratch_path

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 1
# Words whose ids a Python worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_000_000

_SEPARATOR = "\x01"
_encoders: dict[str, "WordEncoder"] = {}


@cache
def _is_letter(char: str) -> bool:
    """Whether ``char`` is still a single letter in lower case and composed form."""
    return unicodedata.normalize("NFC", char.lower()).isalpha()


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Fits vocabularies that ignore case and drop white space, so that a text's ids
    are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.marks = {c: ids.tobytes() for c, ids in zip(".,", self._ids([".", ","]), strict=True)}
        self.separator = self._ids([_SEPARATOR])[0][0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _SEPARATOR not in w]
        for word, ids in zip(odd := [w for w in words if _SEPARATOR in w], self._ids(odd), strict=True):
            self.known[word] = ids.tobytes()
        groups = [plain[k:k + 500] for k in range(0, len(plain), 500)]
        for group in groups:  # one text at a time: an encoding takes far more room than its ids
            ids = self._ids([f" {_SEPARATOR} ".join(group)])[0]
            cuts = np.flatnonzero(ids == self.separator).tolist()
            data = ids.tobytes()
            for word, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)], strict=True):
                self.known[word] = data[4 * a + 4:4 * b]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(starts, ids) of the texts, each followed by ``end_id``."""
        # Special tokens are matched before case is dropped, so texts that may hold one keep theirs.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        starts, codes, words = split_words(texts)
        # A full stop or comma after a letter is always a token of its own; a mark that the letter ends in may join it.
        parts = [(w[:-1], w[-1]) if w[-1:] in self.marks and _is_letter(w[-2:-1]) else (w, "") for w in words.to_pylist()]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(list({w for w, _ in parts if w not in self.known}))
        each = [self.known[w] + self.marks[mark] if mark else self.known[w] for w, mark in parts]
        each.append(np.uint32(end_id).tobytes())
        word_starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in each])])
        codes = np.insert(codes, starts[1:], len(parts))
        ids, ends = ragged_take(word_starts, np.frombuffer(b"".join(each), np.uint32), codes)
        return ends[starts + np.arange(len(starts))], ids


def _encoder(tokenizer_json: str) -> WordEncoder:
    if tokenizer_json not in _encoders:
        _encoders.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


class _ShardWriter:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, filesystem: fs.FileSystem, path: str, length: int, vocabulary_size: int) -> None:
        self.length, self.left, self.total = length, np.zeros(0, np.uint32), 0
        self.schema = _sequence_schema(length, pa.uint16() if vocabulary_size <= 2**16 else pa.uint32())
        self.writer = pa.ipc.new_file(filesystem.open_output_stream(path), self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.left = np.concatenate([self.left, ids])
        block = self.length * BATCH_SEQUENCES
        full = len(self.left) // block * block
        for at in range(0, full, block):
            self._write(self.left[at:at + block], block)
        self.left = self.left[full:].copy()

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.schema.field(0).type.value_type.to_pandas_dtype())
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(size) < len(ids))]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if len(self.left):
            self._write(self.left, -(-len(self.left) // self.length) * self.length)
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` and write the ids in ascending order of their document ids.

    Returns one stored row per shard with the files' paths, the ids of all shards
    before it (``start``), and its numbers of ids and documents.  Every document,
    also one whose text is null or empty, is followed by ``end_id``.  A null
    document id comes first.  A task that runs again writes files of new names;
    only those in the returned table count.
    """
    spark = docs.sparkSession
    target = folder or scratch_path(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = rows.schema["doc_id"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, index = _encoder(tokenizer.value), None, None
        documents, first = 0, None
        for batch in bounded(batches, max_bytes=8_000_000):
            starts, ids = encoder.encode(batch.column(1), end_id)
            if writer is None:
                filesystem, base = fs.FileSystem.from_uri(target)
                filesystem.create_dir(base, recursive=True)
                name, first = uuid.uuid4().hex, batch.column(0).slice(0, 1)
                writer = _ShardWriter(filesystem, f"{base}/{name}.sequences.arrow", sequence_length,
                                      max(end_id + 1, encoder.tokenizer.get_vocab_size()))
                schema = pa.schema([("doc_id", batch.column(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = pa.ipc.new_file(filesystem.open_output_stream(f"{base}/{name}.documents.arrow"), schema)
            index.write_batch(pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts[:-1] + writer.total), pa.array(np.diff(starts))], schema=schema))
            writer.add(ids)
            documents += batch.num_rows
        if writer is not None:
            writer.close()
            index.close()
            yield pa.RecordBatch.from_arrays(
                [first, pa.array([f"{target}/{name}.sequences.arrow"]), pa.array([f"{target}/{name}.documents.arrow"]),
                 pa.array([writer.total]), pa.array([documents])],
                names=["first_id", "sequences", "documents", "n_tokens", "n_documents"])

    shards = store(rows.mapInArrow(
        task, f"first_id {id_type.dataType.simpleString()}, sequences string, documents string, n_tokens long, n_documents long"), "token-shards")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    filesystem, base = fs.FileSystem.from_uri(path)
    local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(base) if local else filesystem.open_input_file(base))


class TokenSequences:
    """Random access to the sequences of one shard, without copies where it can be mapped."""

    def __init__(self, path: str) -> None:
        self.file = _open(path)
        self.full = self.file.get_batch(0).num_rows if self.file.num_record_batches else 0

    def __len__(self) -> int:
        batches = self.file.num_record_batches
        return (batches - 1) * self.full + self.file.get_batch(batches - 1).num_rows if batches else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``i``, both views of the file."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // self.full)
        ids, mask = (batch.column(k)[i % self.full].values for k in (0, 1))
        return ids.to_numpy(zero_copy_only=True), mask


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read the files that :func:`write_token_files` lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit integers) of every document.
    """
    id_type = shards.schema["first_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                sequences, index = _open(shard["sequences"]), _open(shard["documents"])
                held, at, begin = np.zeros(0, np.uint32), 0, 0
                for k in range(index.num_record_batches):
                    documents = index.get_batch(k)
                    ends = (documents.column(1).to_numpy() + documents.column(2).to_numpy()).astype(np.int64)
                    parts = [held]
                    size = len(held)
                    while begin + size < ends[-1]:
                        part = sequences.get_batch(at)
                        ids = part.column(0).flatten().filter(part.column(1).flatten()).to_numpy()
                        parts.append(ids.astype(np.uint32))
                        size, at = size + len(ids), at + 1
                    held = np.concatenate(parts)
                    data = held[:ends[-1] - begin].astype("<u4").tobytes()
                    offsets = np.concatenate([[0], (ends - begin) * 4]).astype(np.int64)
                    held, begin = held[ends[-1] - begin:], int(ends[-1])
                    binary = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays(
                        [documents.column(0), pc.add(documents.column(1), shard["start"]), documents.column(2), binary.cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "token_ids"])

    spread = shards.select("sequences", "documents", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(task, f"doc_id {id_type}, start long, n_tokens long, token_ids binary")


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
