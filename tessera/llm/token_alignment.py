"""Alignment of two tokenizations of the same texts by pointer jumping.

Every token points to the token of the other side that overlaps it and reaches
farthest right.  Doubling these pointers, for all tokens of a batch at once, leads
each token to the last one of its group: the smallest stretch of text that both
sides cut at its two ends.

Neither vocabulary has tokens that run on across a single space between words, so a
word's tokens, groups and links are the same wherever it stands.  A batch encodes and
aligns each distinct word once, and its texts are put together from their words.

Which ids are linked in how many documents is counted over the whole corpus.
Blocks of documents list their distinct links once, so that links, and not their
occurrences, are counted and looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm.byte_pairs import _byte_characters
from tessera.llm.byte_tokens import ByteTable, tokenizer_from
from tessera.llm.texts import bounded, distinct_words, ragged_take, store

BLOCK_BYTES = 2_000_000
WORDS_AT_ONCE = 256
_SPACE_MARK = "▁"
_INNER_SPACE = re.compile(r"\S ")
_ADDED = ("block", "n_a", "n_b", "n_groups", "n_links", "groups", "codes", "times", "links", "link_docs")


def byte_level_table(tokenizer: Tokenizer) -> ByteTable:
    """Bytes of the tokens of a byte-level vocabulary."""
    to_byte = _byte_characters()
    return ByteTable({i: bytes(to_byte[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
                      if all(c in to_byte for c in token)})


def piece_table(pieces: sentencepiece.SentencePieceProcessor) -> ByteTable:
    """Bytes of the tokens of a piece vocabulary with byte fallback."""
    spelled = {}
    for i in range(pieces.vocab_size()):
        if pieces.is_byte(i):
            spelled[i] = bytes([int(pieces.id_to_piece(i)[3:-1], 16)])
        elif not pieces.is_control(i) and not pieces.is_unknown(i):
            spelled[i] = pieces.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
    return ByteTable(spelled)


@lru_cache(maxsize=1)
def _piece_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_words(encode: Callable[[list[str]], Iterable[list[int]]], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word, as (starts, ids).  ``encode`` gets some words at a time."""
    counts, ids = [], []
    for begin in range(0, len(words), WORDS_AT_ONCE):
        found = list(encode(words[begin:begin + WORDS_AT_ONCE]))
        counts += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), np.concatenate([np.zeros(0, np.uint32), *ids])


def keeps_words_apart(table: ByteTable) -> bool:
    """Whether no token of a vocabulary holds a space after a character that isn't white space."""
    tokens, cuts = table.bytes.tobytes(), table.starts.tolist()
    return not any(_INNER_SPACE.search(tokens[a:b].decode(errors="replace")) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last B token of the group of every A token and every B token.

    The arrays hold the offset at which each token ends, in a text that both sides
    cover from the start to the same last byte.
    """
    n_a = len(ends_a)
    successor = np.concatenate([n_a + np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)])
    # A B token that ends together with its partner is the last of its group.
    last = np.flatnonzero(ends_a[successor[n_a:]] == ends_b) + n_a
    successor[last] = last
    while not np.array_equal(further := successor[successor], successor):
        successor = further
    return successor[:n_a] - n_a, successor[n_a:] - n_a


def spell_groups(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;``, and the offset at which each group begins, the total being last."""
    n_groups = int(group_b[-1]) + 1 if len(group_b) else 0
    in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    before_a, before_b = (np.concatenate([[0], np.cumsum(n)]) for n in (in_a, in_b))
    place_a, place_b = np.arange(len(ids_a)) + before_b[group_a], np.arange(len(ids_b)) + before_a[group_b + 1]
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    ends = before_a + before_b
    marks[ends[:-1] + in_a - 1], marks[ends[1:] - 1] = ord("|"), ord(";")
    distinct, codes = np.unique(ids, return_inverse=True)
    digits = [f"{i} ".encode() for i in distinct.tolist()]
    starts = np.concatenate([[0], np.cumsum([len(d) for d in digits], dtype=np.int64)])
    data, offsets = ragged_take(starts, np.frombuffer(b"".join(digits), np.uint8), codes)
    data[offsets[1:] - 1] = marks
    return data.tobytes(), offsets[ends]


def _same_bytes(starts: np.ndarray, ids: np.ndarray, table: ByteTable, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text join to the text."""
    spelled, offsets = table.spell(ids)
    data, cuts = spelled.tobytes(), offsets[starts].tolist()
    return np.array([data[a:b] == text for a, b, text in zip(cuts[:-1], cuts[1:], texts, strict=True)], bool)


def align_batch(starts_a: np.ndarray, ids_a: np.ndarray, starts_b: np.ndarray, ids_b: np.ndarray,
                table_a: ByteTable, table_b: ByteTable) -> dict[str, np.ndarray | bytes]:
    """Groups and links of texts whose tokens join to the same bytes on both sides.

    Returns the number of groups and links before each text (``groups``, ``links``),
    the groups in writing (``written``, with ``cuts``), and for every link its text
    (``text``) and its two ids as one number (``pair``).
    """
    ends_a, ends_b = (np.cumsum(np.diff(table.starts)[ids]) for table, ids in ((table_a, ids_a), (table_b, ids_b)))
    last_a, last_b = group_ends(ends_a, ends_b)
    closing = np.cumsum(last_b == np.arange(len(last_b)))
    group_a, group_b = closing[last_a] - 1, closing[last_b] - 1
    written, cuts = spell_groups(ids_a, ids_b, group_a, group_b)
    groups = np.concatenate([[0], closing])[starts_b]
    # An A token overlaps the B tokens from the one over its first byte to the one over its last.
    begins = ends_a - np.diff(table_a.starts)[ids_a]
    first, last = np.searchsorted(ends_b, begins, side="right"), np.searchsorted(ends_b, ends_a)
    sizes = last - first + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    partner = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
    pair = np.repeat(ids_a.astype(np.int64) << 32, sizes) | ids_b[partner]
    links = offsets[starts_a]
    return {"groups": groups, "links": links, "written": written, "cuts": cuts[groups], "pair": pair,
            "text": np.repeat(np.arange(len(starts_a) - 1), np.diff(links))}


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values[starts[i]:starts[i + 1]]`` for every ``i``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


def text_links(found: dict[str, np.ndarray | bytes], starts: np.ndarray,
               codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct links of texts that are made of aligned words, as (links, starts, codes, times).

    ``found`` is the alignment of the distinct words, and text ``i`` holds the words
    ``codes[starts[i]:starts[i + 1]]``.  It has each link ``links[c]`` of its codes ``c``
    once, with its number of occurrences.
    """
    links, code = np.unique(found["pair"], return_inverse=True)
    size, n_words, n_texts = max(1, len(links)), len(found["links"]) - 1, len(starts) - 1
    named, times = np.unique(found["text"] * size + code, return_counts=True)
    of_word, code = np.divmod(named, size)
    word_starts = np.searchsorted(of_word, np.arange(n_words + 1))
    held, often = np.unique(np.repeat(np.arange(n_texts), np.diff(starts)) * max(1, n_words) + codes, return_counts=True)
    text, word = np.divmod(held, max(1, n_words))
    listed, offsets = ragged_take(word_starts, code, word)
    repeats = ragged_take(word_starts, times, word)[0] * np.repeat(often, np.diff(offsets))
    named, place = np.unique(np.repeat(text, np.diff(offsets)) * size + listed, return_inverse=True)
    of_text, code = np.divmod(named, size)
    return links, np.searchsorted(of_text, np.arange(n_texts + 1)), code, np.bincount(place, repeats, len(named))


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))


def align_tokens(docs: DataFrame, tokenizer_path: str, pieces_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its texts cut into the groups on which two tokenizers agree.

    Side A is the byte-level vocabulary of a tokenizer JSON file, side B the piece
    vocabulary of a model file; both encode the text after one space, without
    special tokens.  Adds, in place of columns of these names:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of both sides, groups, and
      pairs of an A and a B token whose bytes overlap
    * ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``
    * ``block``, ``codes``, ``times``, ``links``, ``link_docs``: the links, for
      :func:`link_statistics`

    A null or empty text has no tokens, nor has one that a side doesn't give back
    byte by byte, such as one that holds U+2581.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        stored = file.read()
    with open(pieces_path, "rb") as file:
        model = file.read()
    tables = byte_level_table(Tokenizer.from_str(stored)), piece_table(_piece_processor(model))
    shared = spark.sparkContext.broadcast((stored, model, tables))
    by_word = all(map(keeps_words_apart, tables))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, model, tables = shared.value
        tokenizer, pieces = tokenizer_from(stored), _piece_processor(model)
        block = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, max_bytes=BLOCK_BYTES):
            texts = ["" if _SPACE_MARK in text else text for text in pc.fill_null(batch.column(1), "").to_pylist()]
            starts, codes, words = distinct_words(texts, by_word)
            # Each word follows a space, which the pieces' library adds itself.
            spaced = [f" {word}" for word in words]
            sides = (encode_words(lambda some: [x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)], spaced),
                     encode_words(lambda some: pieces.encode(some, num_threads=1), words))
            spelled = [word.encode() for word in spaced]
            same = np.logical_and(*(_same_bytes(*side, table, spelled) for side, table in zip(sides, tables, strict=True)))
            # A text counts if all its words do, and a word if such a text holds it.
            whole = sums(~same[codes], starts) == 0
            codes = codes[np.repeat(whole, np.diff(starts))]
            starts = np.concatenate([[0], np.cumsum(np.where(whole, np.diff(starts), 0))])
            used = np.bincount(codes, minlength=len(words)) > 0
            sides = [(np.concatenate([[0], np.cumsum(np.where(used, np.diff(begins), 0))]), ids[np.repeat(used, np.diff(begins))])
                     for begins, ids in sides]
            found = align_batch(*sides[0], *sides[1], *tables)
            cuts = found["cuts"].tolist()
            written = [found["written"][a:max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            counts = [sums(np.diff(x)[codes], starts) for x in (sides[0][0], sides[1][0], found["groups"], found["links"])]
            links, text_starts, code, times = text_links(found, starts, codes)
            first = np.minimum(np.arange(len(texts) + 1), 1) * len(links)  # the block's first row lists its links
            places, of = starts.tolist(), codes.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(texts), block)), *map(pa.array, counts),
                 pa.array([";".join(map(written.__getitem__, of[a:b])) for a, b in zip(places[:-1], places[1:], strict=True)], pa.string()),
                 _lists(text_starts, code.astype(np.int32)), _lists(text_starts, times.astype(np.int32)),
                 _lists(first, links), _lists(first, np.bincount(code, minlength=len(links)))],
                names=["doc", *_ADDED])
            block += 1

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in _ADDED]).alias("doc"), F.col(text_col).alias("text"))
    schema = rows.select("doc").schema
    for name in _ADDED:
        kinds = {"groups": T.StringType()} | dict.fromkeys(("codes", "times"), T.ArrayType(T.IntegerType())) | dict.fromkeys(
            ("links", "link_docs"), T.ArrayType(T.LongType()))
        schema = schema.add(name, kinds.get(name, T.LongType()))
    return rows.mapInArrow(task, schema).select("doc.*", *_ADDED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(``link``, ``docs``, ``best``): in how many documents two ids are linked, and whether no other
    partner of the A id has more.  A link holds the A id in its upper and the B id in its lower 32 bits."""
    listed = aligned.select(F.explode(F.arrays_zip("links", "link_docs")).alias("x")).select("x.links", "x.link_docs")
    counts = store(listed.groupBy(F.col("links").alias("link")).agg(F.sum("link_docs").alias("docs")), "token-links")
    id_a = F.shiftright("link", 32)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("docs").alias("highest"))
    return counts.join(highest, id_a == F.col("id_a")).select("link", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def link_statistics(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the corpus of all documents.

    ``aligned`` are stored rows of :func:`align_tokens`.  Replaces the columns about
    links by ``n_best``, the number of links that are the A id's most common one
    (ties included), and ``count_sum``, the sum over links of the number of documents
    that have them.
    """
    listed = aligned.select(F.col("block").alias("of"), F.posexplode("links").alias("code", "link"))
    known = listed.join(link_counts(aligned), "link").select("of", "code", "docs", "best")
    kept = [c for c in aligned.columns if c not in ("links", "link_docs", "codes", "times")]
    rows = aligned.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), "block", "codes", "times")
    schema = rows.select("doc").schema.add("n_best", "long").add("count_sum", "long")

    def add_up(texts: pa.Table, links: pa.Table) -> pa.Table:
        docs, best = np.zeros(links.num_rows + 1, np.int64), np.zeros(links.num_rows + 1, np.int64)
        docs[links["code"].to_numpy()], best[links["code"].to_numpy()] = links["docs"].to_numpy(), links["best"].to_numpy()
        codes, times = (texts[c].combine_chunks() for c in ("codes", "times"))
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(codes).to_numpy(zero_copy_only=False))]).astype(np.int64)
        code, often = codes.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(value[code] * often)])[starts]) for value in (best, docs)]
        return pa.table([texts["doc"], *map(pa.array, sums)], names=["doc", "n_best", "count_sum"])

    return rows.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(add_up, schema).select("doc.*", "n_best", "count_sum")


def default_paths() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
