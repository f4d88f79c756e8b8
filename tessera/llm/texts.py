"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.session import store as store

BATCH_BYTES = 16_000_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
# A single space between other characters: no token of a byte-pair vocabulary runs across its left side.
_BREAK = re.compile(r" (?<=\S )(?=\S)")


def without_white_space(text: Column) -> Column:
    """``text`` (null: empty) without ASCII white space."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BATCH_BYTES,
            max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``max_rows`` at most, whose texts take ``max_bytes`` at most.

    Keeps a task's memory within bounds when texts are long.  A longer text comes alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = min(begin + max_rows, max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right"))))
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of a batch of texts between ASCII white space, as codes.

    Returns (starts, codes, words): text ``i`` holds
    ``words[codes[starts[i]:starts[i + 1]]]``.  Null texts hold no word.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # left by white space at the ends of a text
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return starts, codes, encoded.dictionary


def ragged_take(starts: np.ndarray, values: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[p]:starts[p + 1]]`` for every ``p`` in ``picks``.

    Returns the values and the offset at which each pick begins, with the total
    as the last offset.
    """
    sizes = (starts[1:] - starts[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(ends[-1], values.dtype)
    # In blocks, as the index of a block takes several times the room of its values.
    cuts = np.unique(np.concatenate([np.searchsorted(ends, np.arange(0, ends[-1], 1 << 20)), [len(picks)]])).tolist()
    for a, b in zip([0, *cuts], cuts, strict=False):
        index = np.arange(ends[a], ends[b]) + np.repeat(starts[picks[a:b]] - ends[a:b], sizes[a:b])
        out[ends[a]:ends[b]] = values[index]
    return out, ends


def token_parts(text: str, size: int = 250_000) -> list[str]:
    """``text`` in parts of about ``size`` characters that can be encoded one by one.

    Each part but the first begins with a single space that follows a word, where
    every byte-pair tokenizer starts a new token.  Text without such a place stays whole.
    """
    parts, begin = [], 0
    while len(text) - begin > size and (found := _BREAK.search(text, begin + size)):
        parts.append(text[begin:found.start()])
        begin = found.start()
    return [*parts, text[begin:]]


def distinct_words(texts: list[str], split: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts cut at the single spaces between their words, which are left out.

    Returns (starts, codes, words): text ``i`` is
    ``" ".join(words[c] for c in codes[starts[i]:starts[i + 1]])``, each of ``words`` being
    listed once.  Wider white space stays inside a word.  An empty text has no word.
    Without ``split`` a text is one word.
    """
    parts = [(_BREAK.split(text) if split else [text]) if text else [] for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    places = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
    return starts, np.fromiter(map(places.__getitem__, chain.from_iterable(parts)), np.int64, starts[-1]), list(places)
