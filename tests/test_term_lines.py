from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from tessera.sources.run_records import content_key

# Stored count lines, good and damaged (all made up for the test).
COUNT_LINES = [
    "x@a\t2",            # ok
    "u@v.org@a\t1",      # ok: the term holds '@'
    "y@b\t3",            # conflict with the next line
    "y@b\t4",
    "no tab here",       # malformed
    "z@b\tseven",        # malformed: not a number
    "z@b\t",             # malformed: empty value
    "@b\t1",             # malformed: no term
    "z@b\t1\t2",         # malformed: extra field
    "z@b\t-1",           # malformed: negative
    "z@b\t0",            # malformed: zero
    "z@b\t1234567890123456789",  # malformed: 19 digits
    "w@\t1",             # malformed: no document
]


def test_content_key_tells_nulls_repeats_and_columns_apart(spark):
    tables = [[], [("a", None)], [(None, "a")], [("a", "")], [("a", None)] * 2, [("a", None), ("b", "c")]]
    keys = [content_key(spark.createDataFrame(t, "x string, y string")) for t in tables]
    assert len(set(keys)) == len(tables)
