from __future__ import annotations

import time
from datetime import timedelta

import pytest

from support import T0, corpus_lines, rows
from tessera.operators import images as io
from tessera.operators import text as ops
from tessera.sources import corpus as src
from tessera.streaming import corpus_stream, image_stream

ARRIVALS = [
    {"/c/a.txt": ["x x y", ""], "/c/b.txt": ["y z"]},
    {"/c/late/a.md": ["x w"], "/c/_tmp.txt": ["hidden"]},   # a late file of document a
    {"/c/a.txt": ["x x y", ""], "/c/c.txt": [None, "   "]},  # a.txt delivered again
    {"/c/d.txt": ["z z q"]},
]


def land(spark, folder, i, files):
    """Write one arrival as its own parquet folder (made-up lines)."""
    modified = {p: T0 - timedelta(days=3) if "late" in p else T0 for p in files}
    corpus_lines(spark, files, modified).coalesce(1).write.parquet(f"{folder}/arrival={i:04d}")


def batch_result(spark, folder):
    return src.readable_lines(src.read_corpus_lines(spark, f"{folder}/arrival=*"))


def test_counts_survive_a_restart_and_match_the_batch_job(spark, workdir):
    incoming, ckpt, sink = f"{workdir}/in", f"{workdir}/ckpt", f"{workdir}/counts"
    for i in (0, 1):
        land(spark, incoming, i, ARRIVALS[i])
    corpus_stream.run_term_counts(spark, incoming, ckpt, sink)
    first = rows(corpus_stream.current_term_counts(spark, sink))
    assert ("a", "x", 3) in first
    for i in (2, 3):
        land(spark, incoming, i, ARRIVALS[i])
    corpus_stream.run_term_counts(spark, incoming, ckpt, sink)   # restart from the checkpoint
    got = rows(corpus_stream.current_term_counts(spark, sink))
    assert got == rows(ops.term_counts(batch_result(spark, incoming)))
    weights = rows(corpus_stream.current_tfidf(spark, sink))
    want = rows(ops.tfidf(batch_result(spark, incoming)))
    assert [w[:2] for w in weights] == [w[:2] for w in want]
    assert [w[2] for w in weights] == pytest.approx([w[2] for w in want], abs=1e-12)


def test_stop_in_the_middle_of_a_stream(spark, workdir):
    incoming, ckpt, sink = f"{workdir}/in", f"{workdir}/ckpt", f"{workdir}/counts"
    for i, files in enumerate(ARRIVALS):
        land(spark, incoming, i, files)
    query = corpus_stream.start_term_counts(spark, incoming, ckpt, sink, available_now=False,
                                            processing_time="100 milliseconds")
    deadline = time.time() + 60
    while time.time() < deadline and (query.lastProgress is None
                                      or query.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    query.stop()
    corpus_stream.run_term_counts(spark, incoming, ckpt, sink)
    assert rows(corpus_stream.current_term_counts(spark, sink)) == \
        rows(ops.term_counts(batch_result(spark, incoming)))


def test_picture_checks_are_made_once(spark, workdir):
    schema = image_stream.IMAGES_SCHEMA
    pics = [(1, "u1", "channels_last", (224, 224, 3, [0.0] * 150528), T0),
            (2, "u2", "channels_first", (48, 48, 1, [0.0] * 2304), T0),
            (3, "u3", "channels_last", None, T0 - timedelta(days=2))]
    for i, p in enumerate(pics):
        spark.createDataFrame([p], schema).write.parquet(f"{workdir}/in/arrival={i:04d}")
        if i == 1:
            image_stream.finish(image_stream.start_shape_checks(
                spark, f"{workdir}/in", f"{workdir}/ckpt", f"{workdir}/out"))
    image_stream.finish(image_stream.start_shape_checks(
        spark, f"{workdir}/in", f"{workdir}/ckpt", f"{workdir}/out"))
    got = rows(image_stream.read_sink(spark, f"{workdir}/out"))
    want = rows(io.shape_check(spark.read.schema(schema).parquet(f"{workdir}/in")))
    assert got == want and len(got) == 12
