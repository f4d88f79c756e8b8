"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is its set of five-word shingles (lower case; words lie between ASCII
white space).  Each counts once, however often it occurs, so that one phrase said
over and over doesn't stand for the whole text.  ProbMinHash lets every shingle
send points of a Poisson process, at a rate of its weight, to random registers.
A register keeps the shingle whose point arrived first.  All weights are equal
here, so two registers agree with the Jaccard similarity of the two sets, the
measure that also decides in the end.  A document stops drawing points once the
next arrival can't change any register.

Documents whose registers agree in a whole band become candidates.  Inside a
band's bucket every member meets one pivot, unless their registers agree too rarely
for the similarity asked for.  Members of buckets that still hold different components
afterwards meet through their rarest shingles: similar sets share one of these, at
places that leave room for the overlap they need.  All these pairs are checked by the
exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import bounded, split_words, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 40 bands of 7 registers miss a pair of similarity 0.8 once in 10,000 times, and
# make candidates of pairs below 0.3 less than once in 100.
BANDS, BAND_ROWS = 40, 7
PIVOT_ROUNDS = 1
# Registers may estimate a similarity lower by this, over three standard errors, before a pair is given up.
MARGIN = 0.08
_MARKS = -(-BANDS * BAND_ROWS // 16)  # integers that hold four bits of every register

# Bits that tell, for as many classes of shingles, whether a set holds an odd number of them.
PARITY_BITS = 1024

SKETCH_SCHEMA = "row long, words_a long, words_b long, n int, shingles array<int>, bands array<long>, marks array<long>, parity array<long>"


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of unsigned 64-bit values."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts.

    Returns (document, shingle, count, digest_a, digest_b); the first three are
    sorted by document and shingle, the digests identify each text's word order.
    A text of fewer than five words is one shingle; one without words has none.
    """
    starts, codes, words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    n_docs = len(starts) - 1
    hashes = pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False) if len(words) else np.zeros(0, np.uint64)
    tokens = hashes[codes]
    sizes = np.diff(starts)
    doc_of = np.repeat(np.arange(n_docs), sizes)
    place = np.arange(len(tokens)) - starts[:-1][doc_of]
    digests = []
    for seed in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens ^ mix(place.astype(np.uint64), seed), seed), dtype=np.uint64)])
        digests.append(sums[starts[1:]] - sums[starts[:-1]])
    padded = np.concatenate([tokens, np.zeros(SHINGLE_WORDS, np.uint64)])
    combined = np.zeros(len(tokens), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = place + k < sizes[doc_of]
        combined = mix(combined ^ np.where(inside, padded[k:k + len(tokens)], np.uint64(0)), k + 3)
    full = place <= np.maximum(sizes[doc_of] - SHINGLE_WORDS, 0)
    keys = np.sort((doc_of[full].astype(np.uint64) << np.uint64(40)) | (combined[full] >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64(2**40 - 1), counts, *digests


def prob_min_hash(document: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int,
                  registers: int) -> np.ndarray:
    """ProbMinHash signatures (documents x registers) of weighted elements.

    Each register holds the low 32 bits of the hash of the element that reached
    it first.  Documents without elements keep the largest value everywhere.
    """
    never = np.uint64(2**64 - 1)
    table = np.full(n_docs * registers, never)
    arrival = np.zeros(len(element))
    low = mix(element, 0) & np.uint64(2**32 - 1)
    point = 0
    while len(element):
        point += 1
        draw = mix(element, 2 * point)
        arrival = arrival - np.log1p(-(draw >> np.uint64(11)) * 2.0**-53) / weight
        register = (mix(element, 2 * point + 1) % np.uint64(registers)).astype(np.int64)
        # Positive 32-bit floats order like their bits, so one integer holds time and element.
        packed = (arrival.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | low
        np.minimum.at(table, document * registers + register, packed)
        latest = (table.reshape(n_docs, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        # A later point of this element comes after the last one it sent.
        alive = (packed >> np.uint64(32)).astype(np.uint32) < latest[document]
        document, element, weight, arrival, low = (x[alive] for x in (document, element, weight, arrival, low))
    return (table & np.uint64(2**32 - 1)).reshape(n_docs, registers)


def _rows_as_lists(table: np.ndarray) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.view(np.int64).ravel()))


def parity_bits(document: np.ndarray, element: np.ndarray, n_docs: int) -> np.ndarray:
    """``PARITY_BITS`` bits for each document, as 64-bit integers.

    Two sets that differ in d elements differ in d bits at most.
    """
    odd = np.bincount(document * PARITY_BITS + (element % np.uint64(PARITY_BITS)).astype(np.int64), minlength=n_docs * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n_docs, PARITY_BITS), axis=1).view(np.uint64)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    """Columns ``words_a`` to ``parity`` of the sketches."""
    document, element, _, digest_a, digest_b = shingle_bags(texts)
    n_docs = len(texts)
    signature = prob_min_hash(document, element, np.ones(len(element)), n_docs, BANDS * BAND_ROWS)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], n_docs, axis=0)
    for k in range(BAND_ROWS):
        bands = mix(bands ^ signature[:, k::BAND_ROWS], k)
    low_bits = np.zeros((n_docs, _MARKS * 16), np.uint64)
    low_bits[:, :BANDS * BAND_ROWS] = signature & np.uint64(15)
    marks = np.zeros((n_docs, _MARKS), np.uint64)
    for k in range(16):
        marks |= low_bits[:, k::16] << np.uint64(4 * k)
    sizes = np.bincount(document, minlength=n_docs)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    shingles = (element & np.uint64(2**32 - 1)).astype(np.uint32).view(np.int32)
    return [
        pa.array(digest_a.view(np.int64)), pa.array(digest_b.view(np.int64)),
        pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles)),
        _rows_as_lists(bands), _rows_as_lists(marks), _rows_as_lists(parity_bits(document, element, n_docs)),
    ]


def _similar(pairs: DataFrame, shapes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    left = shapes.select(F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("in_a"))
    right = shapes.select(F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(common >= F.lit(similarity) * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _may_reach(similarity: float, one: str, other: str) -> Column:
    """Whether the registers behind two ``marks`` agree often enough for the similarity."""
    differing = F.lit(0)
    for k in range(_MARKS):
        x = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    # Unequal registers still share their four bits once in 16 times.
    return differing <= BANDS * BAND_ROWS * (1 - similarity + MARGIN) * 15 / 16


def _pivot_pairs(members: DataFrame, partners: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs of a member and its pivot that differ in component and could be similar by size and registers."""
    other = partners.select("bucket", F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("component_b"),
                            F.col("marks").alias("marks_b"))
    near = (F.least("n", "n_b") >= F.lit(similarity) * F.greatest("n", "n_b")) & (F.col("component") != F.col("component_b"))
    near = near & _may_reach(similarity, "marks", "marks_b")
    return members.join(other, "bucket").filter(near).select(
        F.greatest("row", "b").alias("a"), F.least("row", "b").alias("b")).distinct()


def _rare_shingle_pairs(members: DataFrame, shapes: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs of members in different components that may reach the similarity; no such pair is left out.

    All sets are put in one order, rarest shingles first.  A set of n shingles shares
    more than ``similarity`` x n of them with a similar one, so their first common
    shingle stands among the few at the start of each.  What follows it in both sets
    must be enough for the overlap that their sizes call for, and their parity bits
    must not differ more often than sets of that overlap can.
    """
    rows = shapes.join(members.select("row", "component").distinct(), "row").select("row", "component", "n", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = rows.join(shared, "shingle").groupBy("row", "component", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("rarest"))
    listed = ordered.select("row", "component", "n", (F.col("n") - F.size("rarest")).alias("unshared"), F.posexplode("rarest"))
    left = (F.col("n") - F.col("unshared") - F.col("pos")).alias("left")  # this shingle and what follows it
    share = 2 * similarity / (1 + similarity)  # of the smaller set
    starts = listed.select("row", "component", "n", F.col("col.shingle").alias("shingle"), left).filter(
        F.col("left") >= F.lit(similarity) * F.col("n") - 1e-6)
    starts = store(starts.join(shapes.select("row", "parity"), "row"), "near-copies-starts")
    other = starts.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("row", "component", "n", "left", "parity")])
    smaller = (F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("row") < F.col("row_b")))
    together = F.col("n") + F.col("n_b")
    differing = sum((F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(PARITY_BITS // 64)), F.lit(0))
    fits = ((F.col("n") >= F.lit(similarity) * F.col("n_b")) & (F.least("left", "left_b") >= F.lit(share / 2) * together - 1e-6)
            & (differing <= F.lit(1 - share) * together + 1e-6))
    return (starts.filter(F.col("left") >= F.lit(share) * F.col("n") - 1e-6).join(other, "shingle")
            .filter(smaller & fits & (F.col("component") != F.col("component_b")))
            .select(F.greatest("row", "row_b").alias("a"), F.least("row", "row_b").alias("b")).distinct())


def _components_of_similar(sketches: DataFrame, similarity: float) -> DataFrame:
    """Component (``node``, ``component``) of each distinct text that has a similar one."""
    distinct = sketches.groupBy("words_a", "words_b").agg(F.min("row").alias("row")).select("row")
    entries = store(sketches.filter("n > 0").select("row", "n", "bands").join(distinct, "row", "left_semi")
                    .select("row", "n", F.explode("bands").alias("bucket")), "near-copies-bands")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1").select("bucket")
    members = store(entries.join(shared, "bucket", "left_semi").withColumn("component", F.col("row")), "near-copies-buckets")
    shapes = store(sketches.select("row", "n", "shingles", "marks", "parity").join(members.select("row").distinct(), "row", "left_semi"),
                   "near-copies-shapes")
    members = store(members.join(shapes.select("row", "marks"), "row"), "near-copies-buckets")
    edges = None
    for step in range(PIVOT_ROUNDS + 1):
        if step < PIVOT_ROUNDS:  # one pivot per bucket: the first row, then another one at random
            order = F.col("row") if step == 0 else F.xxhash64("row", F.lit(step))
            partners = store(members.groupBy("bucket").agg(F.min_by(F.struct("row", "n", "component", "marks"), order).alias("pivot"))
                             .select("bucket", "pivot.*"), "near-copies-pivots")
        else:  # what pivots left apart is compared by its rarest shingles
            partners = None
        pairs = _pivot_pairs(members, partners, similarity) if partners else _rare_shingle_pairs(members, shapes, similarity)
        found = store(_similar(pairs, shapes, similarity), "near-copies-edges")
        edges = found if edges is None else edges.union(found)
        components = store(connected_components(edges), "near-copies-components")
        if step < PIVOT_ROUNDS:
            labelled = members.drop("component").join(components.withColumnRenamed("node", "row"), "row", "left").withColumn(
                "component", F.coalesce("component", "row"))
            labelled = store(labelled.select("row", "n", "bucket", "component", "marks"), "near-copies-buckets")
            apart = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
            members = store(labelled.join(apart.select("bucket"), "bucket", "left_semi"), "near-copies-buckets")
    return components


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicate texts of every row.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id of the
    class), ``class_size`` and ``kept`` (true for exactly one row of each class),
    and the row's keys ``key_a`` and ``key_b``, hashes of its id and text.  Two
    texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; classes are the connected components.
    Texts with the same words in the same order are one class; so are all texts
    without words, null texts included.  A null id comes after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    sketched = rows.select("row", "id", F.xxhash64("id", "text").alias("key_a"), F.hash("text", "id").alias("key_b"), "text")
    keyed = _with_sketches(sketched)
    components = _components_of_similar(keyed, similarity)
    texts = store(keyed.groupBy("words_a", "words_b").agg(F.min("row").alias("node")), "near-copies-texts")
    placed = (keyed.select("row", "id", "key_a", "key_b", "words_a", "words_b").join(texts, ["words_a", "words_b"])
              .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    placed = store(placed.select("row", "id", "key_a", "key_b", "component"), "near-copies-placed")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    classes = store(placed.groupBy("component").agg(first, F.count("*").alias("class_size")), "near-copies-classes")
    return placed.join(classes, "component").select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "key_a", "key_b")


def _with_sketches(rows: DataFrame) -> DataFrame:
    """Store each row's id and keys next to its sketch; the text itself isn't stored."""
    schema = f"id {dict(rows.dtypes)['id']}, key_a long, key_b int, {SKETCH_SCHEMA}"
    names = [column.split()[0] for column in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, max_bytes=4_000_000, max_rows=2000):
            kept = [batch.column(name) for name in ("id", "key_a", "key_b", "row")]
            yield pa.RecordBatch.from_arrays([*kept, *_sketch(batch.column("text"))], names=names)

    return store(rows.mapInArrow(task, schema), "near-copies-sketches")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts, and all its columns.

    The row of the smallest id stays.  Of rows that repeat in id and text, one stays.
    """
    kept = near_copies(docs, id_col, text_col, similarity).filter("kept").select("key_a", "key_b")
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.select("doc", F.xxhash64("id", "text").alias("key_a"), F.hash("text", "id").alias("key_b"))
    repeat = F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy(F.xxhash64("doc")))
    return keyed.join(kept, ["key_a", "key_b"]).withColumn("repeat", repeat).filter("repeat = 1").select("doc.*")
