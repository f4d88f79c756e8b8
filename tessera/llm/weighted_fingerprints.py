"""Fingerprints of weighted word bags by consistent weighted sampling.

A text is its bag of words (lower case), weighted by their counts.  Words are dealt
to bins by hash.  In each bin every word draws gamma-distributed variables from its
hash, and the word that they rank first under its weight is the bin's sample.  Two
bags draw the same sample with a probability of their generalised Jaccard
similarity, the sum of the smaller weights over that of the larger.  A word's weight
is dealt out in parts of at most ``PART``, which leaves that sum as it is and keeps
frequent words from filling a bin alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
PART = 2


def _uniform(word: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the word only."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(seed)), 11).cast("double") + 0.5) * 2.0**-53


def _sample(word: Column, weight: Column) -> tuple[Column, Column]:
    """(rank, level) of a word: the least rank of a bin is its sample, made of word and level."""
    rate = -F.log(_uniform(word, 1) * _uniform(word, 2))  # gamma with shape 2
    scale = -F.log(_uniform(word, 3) * _uniform(word, 4))
    shift = _uniform(word, 5)
    level = F.floor(F.log(weight) / rate + shift)
    return F.log(scale) - rate * (level - shift) - rate, level


def weighted_fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", bins: int = BINS, partitioned: bool = False) -> DataFrame:
    """Fingerprint of every text: ``keys`` and ``samples``, an array of at most ``bins`` numbers.

    Rows of equal keys are taken as parts of one text.  Texts without words (null and
    empty ones too) have no samples.  Say ``partitioned`` if the rows are already
    dealt to tasks by some of the keys; they are then not shuffled.
    """
    rows = texts.select(*keys, F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_text"))
    if not partitioned:
        rows = rows.repartition(*keys)
    words = rows.select(*keys, F.explode(F.split("_text", r"[\x20\x09-\x0D]+")).alias("_word"))
    hashed = words.select(*keys, F.when(F.col("_word") != "", F.xxhash64("_word")).alias("_word"))
    counted = hashed.groupBy(*keys, "_word").agg(F.count("*").alias("_weight"))
    part = F.explode(F.sequence(F.lit(0), ((F.col("_weight") - 1) / PART).cast("int"))).alias("_part")
    parts = counted.select(*keys, "_word", "_weight", part).select(
        *keys, F.when(F.col("_word").isNotNull(), F.xxhash64("_word", "_part")).alias("_word"),
        F.least(F.lit(PART), F.col("_weight") - PART * F.col("_part")).alias("_weight"))
    rank, level = _sample(F.col("_word"), F.col("_weight"))
    # One integer orders a bin's words by rank and names the word and its level.
    drawn = F.shiftleft(((F.greatest(F.least(rank, F.lit(63.0)), F.lit(-63.0)) + 64) * 2.0**24).cast("long"), 32).bitwiseOR(
        F.xxhash64("_word", level).bitwiseAND(F.lit(0xFFFFFF)))
    best = parts.select(*keys, F.pmod("_word", F.lit(bins)).alias("_bin"), drawn.alias("_drawn")).groupBy(*keys, "_bin").agg(
        F.min("_drawn").alias("_drawn"))
    sample = F.shiftleft(F.col("_bin"), 24).bitwiseOR(F.col("_drawn").bitwiseAND(F.lit(0xFFFFFF)))
    return best.groupBy(*keys).agg(F.sort_array(F.collect_list(sample)).alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two ``samples``; 1 if both are empty."""
    bins = F.size(F.array_union(F.transform(one, lambda s: F.shiftright(s, 24)), F.transform(other, lambda s: F.shiftright(s, 24))))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / bins)


def as_text(samples: Column) -> Column:
    """``samples`` as one string."""
    return F.array_join(samples.cast("array<string>"), ".")
