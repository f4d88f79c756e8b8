"""Periodic runs against a search of every period and place.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tessera.llm import periodic_runs


def runs_of(words):
    """Runs by trying every period; a stretch counts under its smallest one."""
    found = {}
    for q in range(1, len(words) // periodic_runs.LEAST_REPEATS + 1):
        begin = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - begin >= max(periodic_runs.LEAST_WORDS, periodic_runs.LEAST_REPEATS * q):
                    found.setdefault((begin, i - begin), q)
                begin = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_texts(n):
    pick = random.Random(4)
    for _ in range(n):
        words = []
        for _ in range(pick.randint(0, 5)):
            root = pick.choices("abc", k=pick.randint(1, 12))
            words += (root * 9)[:pick.randint(0, 70)]
        yield words


def test_runs_match_brute_force(spark):
    texts = [None, "", " \n", *["\n ".join(words) for words in repetitive_texts(1500)], "x " * 5000]
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, runs int, start string")
    got = periodic_runs.periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    for r in got.collect():
        words = (r["text"] or "").split()
        expected = runs_of(words)
        assert [tuple(x) for x in r["runs"]] == expected, r["text"]
        assert r["collapsed"] == collapsed(words, expected)


def test_summary_takes_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d e " * 6), (2, "plain words"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).collect()}
    assert tuple(got[1])[2:7] == (3, 8, 6, 1, 6000)
    assert tuple(got[2])[2:7] == tuple(got[3])[2:7] == (0, None, None, None, None)


def test_wavelet_tree_finds_the_next_value():
    pick = np.random.default_rng(2)
    for n in (1, 2, 63, 200):
        values = pick.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        begin = pick.integers(0, n + 1, 300)
        end, limit = np.maximum(begin, pick.integers(0, n + 1, 300)), pick.integers(0, n + 1, 300)
        expected = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(begin, end, limit, strict=True)]
        assert tree.successor(begin, end, limit).tolist() == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert Counter(map(tuple, periodic_runs.run_summary(periodic_runs.periodic_runs(none)).collect())) == Counter()
