"""Helpers shared by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

from tessera.sources.corpus import CORPUS_LINES_SCHEMA

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns when none are given)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def corpus_lines(spark, files: dict[str, list], modified=None):
    """A corpus_lines table from {path: [line, ...]}; line numbers start at 1."""
    data = []
    for path, lines in files.items():
        when = (modified or {}).get(path, T0)
        for i, text in enumerate(lines, start=1):
            data.append((path, i, text, when))
    return spark.createDataFrame(data, CORPUS_LINES_SCHEMA)


def term_lines(spark, lines: list[str], path="/stored/part-r-00000"):
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.createDataFrame([(path, i, s) for i, s in enumerate(lines, start=1)], schema)
