from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tessera.operators import models as mo


def by_hand(rows):
    """The expected result, from all thresholds and all pairs."""
    out = {}
    for dataset in {r[0] for r in rows}:
        part = {s: [(y, p) for d, split, y, p in rows if (d, split) == (dataset, s) and p == p]
                for s in ("train", "validation")}

        def share(t, label, part=part):
            of_label = [p for y, p in part["train"] if y == label]
            return Fraction(sum(p >= t for p in of_label), len(of_label))

        if {y for y, _ in part["train"]} != {0, 1}:
            continue
        t = max((p for _, p in part["train"]), key=lambda t: (share(t, 1) - share(t, 0), t))
        test = part["validation"]
        pairs = [(p > q) + (p == q) / 2 for y, p in test if y == 1 for z, q in test if z == 0]
        counts = [sum((p >= t) == reached and y == label for y, p in test)
                  for reached, label in ((True, 1), (True, 0), (False, 1), (False, 0))]
        out[dataset] = (t, *counts, sum(pairs) / len(pairs) if pairs else None)
    return out


def test_thresholds_equal_a_search_over_all_of_them(spark):
    rng = random.Random(3)
    rows = [(d, rng.choice(["train", "validation"]), y := rng.randint(0, 1),
             round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.3))), digits))
            for d, digits in (("fine", 9), ("coarse", 1)) for _ in range(150)]
    rows += [("nan", "train", 1, 0.5), ("nan", "train", 0, float("nan")), ("nan", "validation", 1, 0.1)]
    rows += [("untested", "train", 1, 0.7), ("untested", "train", 0, 0.7)]
    rows += [("one_label", "train", 1, 0.2), ("one_label", "train", 0, 0.1), ("one_label", "validation", 1, 0.2)]
    scored = spark.createDataFrame(rows, "dataset string, split string, label int, probability double")
    got = {r[0]: tuple(r)[1:] for r in mo.decision_thresholds(scored).collect()}
    want = by_hand(rows)
    assert sorted(got) == sorted(want) == ["coarse", "fine", "one_label", "untested"]
    for dataset, expected in want.items():
        assert got[dataset] == pytest.approx(expected), dataset
    assert mo.decision_thresholds(scored.limit(0)).count() == 0
