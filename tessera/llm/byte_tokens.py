"""Byte-level encoding with the tokenizers library, from a file of token ranks.

Ranks list a token's bytes and its id.  The library wants characters and merge
rules instead, so every byte stands for one printable character, and a token's
merge rules are all its cuts into two shorter tokens, at the token's own rank.
Bytes map back to characters by the same table, which gives the character in which
each token begins, also where a token begins inside one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tessera.llm.byte_pairs import _binary, _byte_characters
from tessera.llm.texts import bounded, ragged_take, token_parts

# Where words end: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def rank_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges the neighbours whose joined bytes have the lowest rank."""
    shown = {byte: char for char, byte in _byte_characters().items()}
    spelled = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
    merges = [(spelled[token[:k]], spelled[token[k:]]) for token in sorted(ranks, key=ranks.__getitem__)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    tokenizer = Tokenizer(models.BPE({spelled[token]: rank for token, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@lru_cache(maxsize=2)
def tokenizer_from(stored: str) -> Tokenizer:
    """The tokenizer of a JSON text, parsed once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(stored)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def encode_parts(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text, as (starts, ids).  Long texts are encoded in parts."""
    parts = [token_parts(text) for text in texts]
    counts, ids = [], []
    for group in parts:
        found = [np.array(x.ids, np.uint32) for part in group for x in tokenizer.encode_batch_fast([part], add_special_tokens=False)]
        counts.append(sum(map(len, found)))
        ids += found
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), np.concatenate([np.zeros(0, np.uint32), *ids])


class ByteTable:
    """The bytes of every token id, in one array."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        size = max(tokens, default=-1) + 1
        self.starts = np.concatenate([[0], np.cumsum([len(tokens.get(i, b"")) for i in range(size)], dtype=np.int64)])
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined bytes of ``ids`` and the offset at which each one begins, the total being last."""
        return ragged_take(self.starts, self.bytes, ids)


def character_starts(starts: np.ndarray, ids: np.ndarray, table: ByteTable) -> np.ndarray:
    """Number, within its text, of the character in which each token begins."""
    spelled, offsets = table.spell(ids)
    # A character begins at every byte that doesn't continue one.
    begun = np.concatenate([[0], np.cumsum((spelled & 0xC0) != 0x80)])
    inside = np.concatenate([(spelled & 0xC0) == 0x80, [False]])[offsets[:-1]]
    return (begun[offsets[:-1]] - inside - np.repeat(begun[offsets[starts[:-1]]], np.diff(starts))).astype(np.uint32)


def _default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_with_ranks(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with its texts as token ids and the characters in which tokens begin.

    Adds ``token_ids`` and ``char_starts`` (both little-endian unsigned 32-bit
    integers) and ``n_tokens``, in place of columns of these names.  Null and empty
    texts have no tokens.  No special token is added or recognised.
    """
    ranks = read_ranks(ranks_path or _default_path())
    shared = docs.sparkSession.sparkContext.broadcast((rank_tokenizer(ranks).to_str(), ByteTable({i: t for t, i in ranks.items()})))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, table = shared.value
        tokenizer = tokenizer_from(stored)
        for batch in bounded(batches, max_bytes=BATCH_BYTES):
            starts, ids = encode_parts(tokenizer, pc.fill_null(batch.column(1), "").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _binary(starts, ids), _binary(starts, character_starts(starts, ids, table)), pa.array(np.diff(starts))],
                names=["doc", "token_ids", "char_starts", "n_tokens"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "char_starts", "n_tokens")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text_col).alias("text"))
    schema = rows.select("doc").schema.add("token_ids", "binary").add("char_starts", "binary").add("n_tokens", "long")
    return rows.mapInArrow(task, schema).select("doc.*", "token_ids", "char_starts", "n_tokens")


def split_ends(data: bytes) -> tuple[int, int]:
    """How many bytes at both ends of ``data`` are parts of characters cut in two.

    The first number counts the bytes that continue a character begun earlier, the
    second those that begin one whose rest is missing.
    """
    lead = next((k for k, byte in enumerate(data[:4]) if byte & 0xC0 != 0x80), min(len(data), 4))
    for k in range(1, min(3, len(data) - lead) + 1):
        byte = data[-k]
        if byte & 0xC0 != 0x80:
            needed = 4 if byte >= 0xF0 else 3 if byte >= 0xE0 else 2 if byte >= 0xC0 else 1
            return lead, k if needed > k else 0
    return lead, 0


def decode_with_ranks(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with the bytes of its ``token_ids`` in place of them.

    Adds ``decoded``, and ``lead`` and ``rest``: its bytes at the start and the end
    that belong to characters which the list of ids cuts in two, as a piece of a
    longer sequence may.  What lies between is text.  Null ids give no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ByteTable({i: t for t, i in read_ranks(ranks_path or _default_path()).items()}))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "token_ids", 4 * BATCH_BYTES):
            stored = pc.fill_null(batch.column(1), b"").to_pylist()
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in stored], dtype=np.int64)])
            spelled, offsets = shared.value.spell(np.frombuffer(b"".join(stored), "<u4"))
            data, cuts = spelled.tobytes(), offsets[starts].tolist()
            decoded = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            ends = np.array([split_ends(x) for x in decoded], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.binary()), pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                             names=["doc", "decoded", "lead", "rest"])

    kept = [F.col(f"`{c}`") for c in encoded.columns if c not in ("token_ids", "decoded", "lead", "rest")]
    rows = encoded.select(F.struct(*kept).alias("doc"), "token_ids")
    schema = rows.select("doc").schema.add("decoded", "binary").add("lead", "integer").add("rest", "integer")
    return rows.mapInArrow(task, schema).select("doc.*", "decoded", "lead", "rest")
