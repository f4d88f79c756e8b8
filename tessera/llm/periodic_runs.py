"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q, in which words q apart are
the same, and which no neighbouring word extends.  Runs are found by matching parts
of a text within the text itself.  Sorting suffixes by doubling names every block of
2^k words.  A run that repeats often enough holds such a block, of q to 2q words,
whose next occurrence begins q words later.  A wavelet tree over the suffix array
finds that occurrence: the smallest position after the block's own in the stretch of
the array that begins with the block.  The distances are the candidate periods, and
comparing blocks of falling size extends each to its whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import bounded, split_words

# A run has at least this many words, and repeats its period this often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
BATCH_BYTES = 1_000_000


def suffix_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Suffix array of ``symbols``, with the blocks of 1, 2, 4, ... symbols that begin at each place.

    Returns (suffixes, blocks, sizes).  ``blocks[k][i]`` is where the suffixes that
    begin with the 2^k symbols from place i start in the array, and ``sizes[k][i]``
    how many there are.  Levels end when no block of the next size occurs twice.
    """
    n = len(symbols)
    suffixes, place, slots = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    size = np.full(n, n)
    following, step, blocks, sizes = symbols.astype(np.int64), 0, [], []
    while len(slots):
        active = suffixes[slots]
        key = place[active] * (int(following.max()) + 2) + following[active] + 1
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        suffixes[slots] = active
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        lengths = np.diff(np.concatenate([begins, [len(key)]]))
        place[active], size[active] = np.repeat(slots[begins], lengths), np.repeat(lengths, lengths)
        slots = slots[np.repeat(lengths > 1, lengths)]
        blocks.append(place.astype(np.int32))
        sizes.append(size.astype(np.int32))
        step = max(1, 2 * step)
        following = np.full(n, -1)
        following[:max(0, n - step)] = place[step:]
    return suffixes, blocks, sizes


class WaveletTree:
    """Finds the next larger value within a stretch of an array of different numbers."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            zero = (values >> bit) & 1 == 0
            before = np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)
            self.levels.append((bit, before, int(before[-1])))
            values = np.concatenate([values[zero], values[~zero]])

    def _smaller(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each stretch are below its limit."""
        count = np.zeros(len(begin), np.int64)
        for bit, before, zeros in self.levels:
            low, high = before[begin], before[end]
            one = (limit >> bit) & 1 == 1
            count += np.where(one, high - low, 0)
            begin, end = np.where(one, zeros + begin - low, low), np.where(one, zeros + end - high, high)
        return count

    def successor(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``limit`` in each stretch, or -1."""
        skip = self._smaller(begin, end, limit)
        found = np.flatnonzero(skip < end - begin)
        begin, end, skip, value = begin[found], end[found], skip[found], np.zeros(len(found), np.int64)
        for bit, before, zeros in self.levels:
            low, high = before[begin], before[end]
            one = skip >= high - low
            skip = np.where(one, skip - (high - low), skip)
            value += one.astype(np.int64) << bit
            begin, end = np.where(one, zeros + begin - low, low), np.where(one, zeros + end - high, high)
        result = np.full(len(limit), -1)
        result[found] = value
        return result


def _common(blocks: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool) -> np.ndarray:
    """How many symbols are the same from ``left`` and ``right`` on, or before them."""
    n, length = len(blocks[0]), np.zeros(len(left), np.int64)
    for k in reversed(range(len(blocks))):
        at_left, at_right = (x - length - 2**k if backwards else x + length for x in (left, right))
        inside = (at_left >= 0) & (at_right < n)
        same = blocks[k][np.where(inside, at_left, 0)] == blocks[k][np.where(inside, at_right, 0)]
        length += np.where(inside & same, 2**k, 0)
    return length


def find_runs(starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Runs of all texts of a batch, one row each: first word (in the batch), length, period.

    ``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``.  Rows are in
    ascending order.
    """
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    # The words of one text differ from those of all others, so that nothing matches across texts.
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    suffixes, blocks, sizes = suffix_blocks(text * (int(codes.max()) + 1) + codes)
    tree, found = WaveletTree(suffixes), []
    for k, (block, size) in enumerate(zip(blocks, sizes, strict=True)):
        at = np.arange(0, len(codes), max(1, 2**k // 2))
        at = at[size[at] > 1]
        following = tree.successor(block[at].astype(np.int64), block[at].astype(np.int64) + size[at], at + 1)
        period = following - at
        near = (following >= 0) & (period <= 2**k) & (2 * period > 2**k)
        at, following = at[near], following[near]
        begin = at - _common(blocks, at, following, True)
        end = following + _common(blocks, at, following, False)
        found.append(np.stack([begin, end - begin, following - at], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])]
    return np.unique(runs, axis=0)


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text without their repeats.

    Words lie between ASCII white space and are numbered from 0.  Adds ``runs``
    (``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``, the words joined by single spaces without those that come after
    the first period of a run, in place of columns of these names.  Null and empty
    texts have no run and collapse to an empty text.  A task holds one whole text at a
    time at least, and some hundred bytes for each of its words.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, max_bytes=BATCH_BYTES):
            starts, codes, words = split_words(batch.column(1))
            runs = find_runs(starts, codes)
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)), words.take(pa.array(codes[kept])))
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            fields = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(starts))).astype(np.int32)), fields)
            yield pa.RecordBatch.from_arrays([batch.column(0), listed, pc.binary_join(left, " ")], names=["doc", "runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text_col).alias("text"))
    added = docs.sparkSession.createDataFrame([], "runs array<struct<start: long, length: long, period: long>>, collapsed string").schema
    schema = rows.select("doc").schema
    for field in added:
        schema = schema.add(field)
    return rows.mapInArrow(task, schema).select("doc.*", "runs", "collapsed")


def run_summary(runs: DataFrame) -> DataFrame:
    """The number of runs of each row and the one that repeats most, in place of ``runs`` and ``collapsed``.

    Adds ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (length /
    period x 1000, rounded down) of the run with the greatest length / period, ties
    going to the smallest start and period, or nulls; and SHA-256 digests of all runs
    and of the collapsed text.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("ratio"), r["start"].alias("start"),
                                                   r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = F.sha2(F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(""), 256)
    kept = [F.col(f"`{c}`") for c in runs.columns if c not in ("runs", "collapsed")]
    best = runs.select(*kept, F.size("runs").cast("long").alias("n_runs"), F.array_min(order).alias("best"),
                       digest.alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return best.select(*kept, "n_runs", "best.start", "best.length", "best.period",
                       F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
