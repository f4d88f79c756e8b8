"""Plan shapes the jobs rely on at scale: one tokenizing pass, hash aggregates, no cartesian joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from support import corpus_lines
from tessera.operators import text as ops
from tessera.sources import corpus as src
from tessera.sources import weights as wt

FILES = {"/c/a.txt": ["x x y all"], "/c/b.txt": ["x z all", "x z all"], "/c/c.txt": ["z z z all"],
         "/c/d.txt": ["", None]}


def final_plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("build", [lambda c: ops.tfidf(c), lambda c: ops.tfidf(c, "tokens"),
                                   lambda c: ops.tfidf_compat(c)])
def test_corpus_is_tokenized_once(spark, build):
    plan = final_plan(build(src.readable_lines(corpus_lines(spark, FILES))))
    assert len(re.findall(r"Generate explode\(.*\[term#\d+\]", plan)) == 1
    for op in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_statistics_subqueries_stay_cheap(spark):
    # The two scalar subqueries run as separate adaptive plans, possibly at the
    # same time, so whether they share the count shuffle depends on timing.
    plan = final_plan(ops.corpus_statistics(src.readable_lines(corpus_lines(spark, FILES))))
    assert plan.count("Generate explode") <= 2
    for op in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_weight_table_checks_use_hash_aggregates(spark):
    import numpy as np
    weights = wt.layers_to_table(spark, "m", [{"activation": "linear", "kernel": np.ones((3, 2)),
                                               "bias": np.zeros(2)}])
    for df in (wt.parameter_check(weights), wt.parameter_counts(weights), wt.assemble(weights)):
        assert "SortAggregate" not in final_plan(df)
