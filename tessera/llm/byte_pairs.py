"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of a batch of documents are encoded together.  An index maps
each mergeable pair to all its positions.  Active pairs are merged in ascending
rank, each at all its positions at once, and the lists of the pairs that appear
left and right of a merge are extended.  A merge only makes pairs of higher
rank, so one ascending run gives what merging word by word gives.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import bounded, ragged_take

_SPACE = r"\t-\r \x85\xa0  -     　"
# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Two white-space characters in a row, in the syntax of Arrow's matcher.
_WIDE_GAP = r"[\t-\r\x{85}\p{Z}]{2}"
_NONE = np.iinfo(np.int64).max


@dataclass
class ByteVocabulary:
    """A byte-level vocabulary: token bytes, merge rules and special tokens."""

    byte_ids: np.ndarray        # id of each of the 256 bytes
    pair_keys: np.ndarray       # sorted keys of the mergeable pairs
    pair_ranks: np.ndarray      # rank of each of them
    merges: np.ndarray          # by rank: left id, right id, merged id
    token_starts: np.ndarray    # offsets into token_bytes, by id
    token_bytes: np.ndarray
    special: dict[str, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or a very large number if it never merges."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in stored vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in byte order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def load_vocabulary(path: str) -> ByteVocabulary:
    """Read a byte-level BPE vocabulary from a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids, to_byte = stored["model"]["vocab"], _byte_characters()
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    spelled = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if token not in special}
    spelled |= {i: token.encode() for token, i in special.items()}
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in stored["model"]["merges"]], dtype=np.int64)
    keys = (merges[:, 0] << 32) | merges[:, 1]
    order = np.argsort(keys)
    size = max(spelled) + 1
    byte_ids = np.zeros(256, np.int64)
    for char, byte in to_byte.items():
        byte_ids[byte] = ids[char]
    return ByteVocabulary(
        byte_ids, keys[order], order.astype(np.int64), merges,
        np.concatenate([[0], np.cumsum([len(spelled.get(i, b"")) for i in range(size)])]),
        np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), np.uint8), special)


def merge_pairs(words: pa.Array, vocabulary: ByteVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word, as (starts, ids)."""
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    size = int(begins[-1])
    if not size:
        return np.zeros(len(words) + 1, np.int64), np.zeros(0, np.uint32)
    first = int(np.frombuffer(words.buffers()[1], np.int32)[words.offset])
    token = vocabulary.byte_ids[np.frombuffer(words.buffers()[2], np.uint8)[first:first + size]]
    following = np.arange(1, size + 1)
    before = np.arange(-1, size - 1)
    edges = begins[lengths.nonzero()[0]]
    before[edges] = -1
    following[edges[1:] - 1] = -1
    following[-1] = -1

    occurrences: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def register(positions: np.ndarray) -> None:
        """Add positions to the lists of the pairs that begin there."""
        ranks = vocabulary.ranks(token[positions], token[following[positions]])
        positions, ranks = positions[ranks != _NONE], ranks[ranks != _NONE]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for k, rank in enumerate(ranks[cuts[:-1]].tolist()):
            if rank not in occurrences:
                occurrences[rank] = []
                heapq.heappush(active, rank)
            occurrences[rank].append(positions[cuts[k]:cuts[k + 1]])

    register(np.flatnonzero(following >= 0))
    while active:
        rank = heapq.heappop(active)
        lists = occurrences.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        left, right, merged = vocabulary.merges[rank]
        second = following[at]
        # An earlier merge may have taken either side of a listed pair.
        still = (token[at] == left) & (second >= 0) & (token[second] == right)
        at, second = at[still], second[still]
        if not len(at):
            continue
        if left == right:  # in a run of equal tokens, pairs are taken from the left
            at = np.sort(at)
            second = following[at]
            joined = np.concatenate([[False], second[:-1] == at[1:]])
            place = np.arange(len(at))
            free = (place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0
            at, second = at[free], second[free]
        token[at] = merged
        token[second] = -1
        after = following[second]
        following[at] = after
        before[after[after >= 0]] = at[after >= 0]
        ahead = before[at]
        ahead = ahead[ahead >= 0]
        register(np.concatenate([at[after >= 0], ahead[token[ahead] != merged]]))
    alive = token >= 0
    return np.concatenate([[0], np.cumsum(alive)])[begins], token[alive].astype(np.uint32)


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts before single spaces, where no word can continue.

    Returns (starts, codes, pieces).  A text with two white-space characters in a
    row stays whole, since the split there depends on what surrounds it.
    """
    wide = pc.match_substring_regex(texts, _WIDE_GAP)
    lists = pc.split_pattern(pc.if_else(wide, "", texts), " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64) * 2 + 1
    codes[starts[:-1]] -= 1  # the first piece has no space before it
    whole = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
    spelled = encoded.dictionary.to_pylist()
    used, codes = np.unique(codes, return_inverse=True)
    pieces = [" " + spelled[c >> 1] if c & 1 else spelled[c >> 1] for c in used.tolist()]
    codes[starts[whole]] = len(pieces) + np.arange(len(whole))
    return starts, codes, pieces + [texts[int(i)].as_py() for i in whole]


def encode_batch(texts: pa.Array, vocabulary: ByteVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text of a batch, as (starts, ids)."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint32)
    starts, codes, pieces = _pieces(texts)
    marks = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
    words: list[str] = []
    counts = np.empty(len(pieces), np.int64)
    for n, piece in enumerate(pieces):
        size = len(words)
        if marks.search(piece):
            at = 0
            for mark in marks.finditer(piece):
                words += [*WORDS.findall(piece[at:mark.start()]), mark.group()]
                at = mark.end()
            words += WORDS.findall(piece[at:])
        else:
            words += WORDS.findall(piece)
        counts[n] = len(words) - size
    encoded = pa.array(words, pa.string()).dictionary_encode()
    word_starts, word_ids = merge_pairs(encoded.dictionary, vocabulary)
    for text, token in vocabulary.special.items():
        at = pc.index(encoded.dictionary, text).as_py()
        if at >= 0:
            sizes = np.diff(word_starts)
            word_ids = np.concatenate([word_ids[:word_starts[at]], np.array([token], np.uint32), word_ids[word_starts[at + 1]:]])
            sizes[at] = 1
            word_starts = np.concatenate([[0], np.cumsum(sizes)])
    ids, ends = ragged_take(word_starts, word_ids, encoded.indices.to_numpy().astype(np.int64))
    piece_starts = ends[np.concatenate([[0], np.cumsum(counts)])]
    ids, ends = ragged_take(piece_starts, ids, codes)
    return ends[starts], ids


def decode_batch(starts: np.ndarray, ids: np.ndarray, vocabulary: ByteVocabulary) -> list[str]:
    """Texts of the id lists; bytes that aren't UTF-8 become U+FFFD."""
    spelled, ends = ragged_take(vocabulary.token_starts, vocabulary.token_bytes, ids)
    data, cuts = spelled.tobytes(), ends[starts].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _binary(starts: np.ndarray, ids: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                 [None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4", copy=False))]).cast(pa.binary())


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with its texts as token ids.

    Adds ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``, in
    place of columns of these names.  Null and empty texts have no tokens.  Special
    tokens are recognised in a text, and none is added.  The file is read once, on
    the driver; tasks get the parsed vocabulary, whose size is fixed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path or _default_path()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, max_bytes=4_000_000):
            starts, ids = encode_batch(batch.column(1), vocabulary.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(starts, ids), pa.array(np.diff(starts))],
                                             names=["doc", "token_ids", "n_tokens"])

    kept = docs.drop("token_ids", "n_tokens")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, rows.select("doc").schema.add("token_ids", "binary").add("n_tokens", "long")).select("doc.*", "token_ids", "n_tokens")


def decode_ids(encoded: DataFrame, vocabulary_path: str | None = None, output_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` in place of them, as ``output_col``.  Null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path or _default_path()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = pc.fill_null(batch.column(1), b"")
            starts = np.concatenate([[0], np.cumsum(pc.binary_length(stored).to_numpy() // 4)]).astype(np.int64)
            ids = np.frombuffer(b"".join(stored.to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decode_batch(starts, ids, vocabulary.value), pa.string())],
                                             names=["doc", output_col])

    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in encoded.columns if c not in ("token_ids", output_col)]).alias("doc"), "token_ids")
    return rows.mapInArrow(task, rows.select("doc").schema.add(output_col, "string")).select("doc.*", output_col)
