"""Encoding by token ranks and alignment of two tokenizers, against the libraries and brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import byte_tokens, token_alignment
from tessera.llm.texts import distinct_words

PIECES = [*"ab c  \n\t's1é日.!", "the", "ing", "<|endoftext|>", "<s>", "aaaa", "    ", " 　", "\x00", "😀", "'ll", " word", " word", " words"]
SCHEMA = "doc_id long, text string, n_tokens string, doc int, groups string"


def odd_texts(n, pieces=PIECES):
    pick = random.Random(3)
    return [None, "", " ", "\n", "word" * 3000, *["".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(n)]]


def table(spark, texts):
    return spark.createDataFrame([(i if i != 7 else None, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("ranks", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=byte_tokens.read_ranks(byte_tokens._default_path()),
                             special_tokens={})


def test_rank_tokens_equal_the_rank_library(spark, reference):
    texts = odd_texts(3000)
    rows = byte_tokens.encode_with_ranks(table(spark, texts)).collect()
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["token_ids"], "<u4").tolist())) for r in rows) == Counter(
        (i if i != 7 else None, tuple(reference.encode_ordinary(t or ""))) for i, t in enumerate(texts))
    for r in rows:
        if r["doc_id"] is not None:
            _, characters = reference.decode_with_offsets(np.frombuffer(r["token_ids"], "<u4").tolist())
            assert np.frombuffer(r["char_starts"], "<u4").tolist() == characters
    decoded = byte_tokens.decode_with_ranks(byte_tokens.encode_with_ranks(table(spark, texts))).collect()
    assert Counter((r["doc_id"], bytes(r["decoded"]), r["lead"], r["rest"]) for r in decoded) == Counter(
        (i if i != 7 else None, (t or "").encode(), 0, 0) for i, t in enumerate(texts))


def test_long_texts_are_encoded_in_parts(reference):
    text = " ".join(random.Random(1).choices(["one", "two,", "\n\n", "", "three"], k=3000))
    parts = byte_tokens.token_parts(text, 100)
    assert "".join(parts) == text and len(parts) > 50
    assert [i for part in parts for i in reference.encode_ordinary(part)] == reference.encode_ordinary(text)


def test_a_piece_of_a_sequence_may_cut_characters(spark, reference):
    ids = reference.encode_ordinary("x😀é日😀")
    whole = reference.decode_bytes(ids)
    lists = [(k, np.array(ids[a:b], "<u4").tobytes()) for k, (a, b) in enumerate((a, b) for a in range(len(ids)) for b in range(a, len(ids) + 1))]
    for r in byte_tokens.decode_with_ranks(spark.createDataFrame(lists, "k int, token_ids binary")).collect():
        data = bytes(r["decoded"])
        assert r["lead"] < 4 and r["rest"] < 4 and data in whole
        data[r["lead"]:len(data) - r["rest"]].decode()


def alignment(tokenizer, pieces, text):
    """(A ids, B ids, groups, linked id pairs) of one text, token by token."""
    if not text:
        return [], [], [], []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    letters = token_alignment._byte_characters()
    spelled_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return [], [], [], []
    spans = []
    for spelled in (spelled_a, spelled_b):
        ends = np.cumsum([len(x) for x in spelled]).tolist()
        spans.append(list(zip([0, *ends[:-1]], ends, strict=True)))
    links = [(i, j) for i, (s, e) in zip(a, spans[0], strict=True) for j, (u, v) in zip(b, spans[1], strict=True) if s < v and u < e]
    groups, begin = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(side, where, strict=True) if begin <= s and e <= end)
                               for side, where in zip((a, b), spans, strict=True)))
        begin = end
    return a, b, groups, links


def test_alignment_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)  # several blocks per task
    texts = odd_texts(400, [*PIECES, "▁"])
    paths = token_alignment.default_paths()
    tokenizer, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    expected = [alignment(tokenizer, pieces, text) for text in texts]
    docs, best = Counter(), defaultdict(int)
    for *_, links in expected:
        docs.update(set(links))
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    aligned = token_alignment.store(token_alignment.align_tokens(table(spark, texts), *paths), "aligned")
    assert aligned.columns[:3] == ["doc_id", "text", "n_tokens"]
    got = token_alignment.link_statistics(aligned).collect()
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got) == Counter(
        (i if i != 7 else None, len(a), len(b), ";".join(groups), len(groups), len(links), sum(docs[x] == best[x[0]] for x in links),
         sum(docs[x] for x in links)) for i, (a, b, groups, links) in enumerate(expected))


def test_empty_table(spark):
    none = table(spark, [])
    assert byte_tokens.decode_with_ranks(byte_tokens.encode_with_ranks(none)).count() == 0
    aligned = token_alignment.store(token_alignment.align_tokens(none, *token_alignment.default_paths()), "aligned")
    assert token_alignment.link_statistics(aligned).count() == 0


def test_split_tokens_of_a_batch_have_offsets():
    table = byte_tokens.ByteTable({0: b"a", 1: "é".encode()[:1], 2: "é".encode()[1:] + b"b"})
    assert byte_tokens.character_starts(np.array([0, 3, 4]), np.array([0, 1, 2, 0]), table).tolist() == [0, 1, 1, 0]
    assert pa.array([1]).type == pa.int64() and os.environ["TOKENIZER_DIR"]


def test_texts_are_cut_into_words_listed_once():
    texts = ["a b a b", "", "a  b\n c a", " ", "\u00a0 a b "]
    starts, codes, words = distinct_words(texts)
    assert words == ["a", "b", "a  b\n c", " ", "\u00a0 a", "b "]
    assert [" ".join(words[c] for c in codes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)] == texts
    assert distinct_words(texts, split=False)[2] == ["a b a b", "a  b\n c a", " ", "\u00a0 a b "]


def test_words_are_kept_apart_only_by_fitting_vocabularies():
    apart = {0: b" a", 1: b"  ", 2: "   ".encode(), 3: b"b"}
    assert token_alignment.keeps_words_apart(byte_tokens.ByteTable(apart))
    assert not token_alignment.keeps_words_apart(byte_tokens.ByteTable(apart | {4: b"a b"}))
    assert not token_alignment.keeps_words_apart(byte_tokens.ByteTable(apart | {4: "é".encode()[1:] + b" "}))
