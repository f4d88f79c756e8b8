from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from support import corpus_lines, rows
from tessera.operators import text as ops
from tessera.sources import corpus as src

FOUR_DOCS = {
    "/c/a.txt": ["x x y all"],
    "/c/b.txt": ["x z all"],
    "/c/c.txt": ["z z z all"],
    "/c/d.txt": ["w W w. all"],
}

# (doc_id, term) -> (tfidf with distinct-term sizes, tfidf with token sizes)
GOLDEN = {
    ("a", "all"): (0.0, 0.0), ("a", "x"): (0.200687, 0.150515), ("a", "y"): (0.200687, 0.150515),
    ("b", "all"): (0.0, 0.0), ("b", "x"): (0.100343, 0.100343), ("b", "z"): (0.100343, 0.100343),
    ("c", "all"): (0.0, 0.0), ("c", "z"): (0.451545, 0.225772),
    ("d", "W"): (0.150515, 0.150515), ("d", "all"): (0.0, 0.0), ("d", "w"): (0.150515, 0.150515),
    ("d", "w."): (0.150515, 0.150515),
}


def corpus(spark, files):
    return src.readable_lines(corpus_lines(spark, files))


@pytest.mark.parametrize("denominator,pos", [("distinct", 0), ("tokens", 1)])
def test_four_document_golden(spark, denominator, pos):
    got = {(d, t): v for d, t, v in rows(ops.tfidf(corpus(spark, FOUR_DOCS), denominator))}
    assert set(got) == set(GOLDEN)
    for key, want in GOLDEN.items():
        assert got[key] == pytest.approx(want[pos], abs=5e-7), key


def test_compat_matches_golden_and_stays_float(spark):
    df = ops.tfidf_compat(corpus(spark, FOUR_DOCS))
    assert dict(df.dtypes)["tfidf"] == "float"
    got = {(d, t): v for d, t, v in rows(df)}
    for key, want in GOLDEN.items():
        assert got[key] == pytest.approx(want[0], abs=5e-7)


def test_fifth_document_separates_fixed_and_counted_corpus_size(spark):
    files = dict(FOUR_DOCS, **{"/c/e.txt": ["all"]})
    compat = {(d, t): v for d, t, v in rows(ops.tfidf_compat(corpus(spark, files)))}
    counted = {(d, t): v for d, t, v in rows(ops.tfidf(corpus(spark, files)))}
    assert compat[("e", "all")] == pytest.approx(-0.096910, abs=5e-7)
    assert counted[("e", "all")] == 0.0
    assert min(counted.values()) >= 0.0


def test_tokens_keep_odd_whitespace_and_drop_separators(spark):
    # Made-up lines: vertical tab, no-break space and ideographic space stay inside tokens.
    files = {"/c/t.txt": ["a\u000bb  c d\te　f\r", "", "   ", None, "﻿bom u@v.org"]}
    got = rows(ops.tokens(corpus(spark, files)), "term")
    assert got == sorted([("a\u000bb",), ("c d",), ("e　f",), ("﻿bom",), ("u@v.org",)])


def test_documents_without_tokens_still_count(spark):
    files = dict(FOUR_DOCS, **{"/c/empty.txt": ["", None, "  \t "]})
    c = corpus(spark, files)
    assert spark.range(1).select(ops.document_count(c)).first()[0] == 5
    dfs = {t: (df, idf) for t, df, idf in rows(ops.document_frequencies(ops.term_counts(c),
                                                                         ops.document_count(c)))}
    assert dfs["all"][0] == 4
    assert dfs["all"][1] == pytest.approx(0.09691, abs=1e-5)
    sizes = {r["doc_id"]: r for r in ops.document_profile(c).collect()}
    assert sizes["empty"]["tokens"] == 0 and sizes["empty"]["lines"] == 3


def test_document_ids_and_hidden_files(spark):
    files = {"/r/a.b.txt": ["t"], "/r/a+b.txt": ["t"], "/r/s p.txt": ["t"], "/r/noext": ["t"],
             "/r/one/a.txt": ["t"], "/r/two/a.md": ["t"], "/r/_SUCCESS": ["t"], "/r/.hidden": ["t"],
             "/r/café.TXT": ["t"]}
    got = dict(rows(src.document_ids(corpus_lines(spark, files))))
    assert got == {"/r/a.b.txt": "a.b", "/r/a+b.txt": "a+b", "/r/s p.txt": "s p",
                   "/r/noext": "noext", "/r/one/a.txt": "a", "/r/two/a.md": "a",
                   "/r/café.TXT": "café"}
    counts = rows(ops.term_counts(corpus(spark, files)))
    assert ("a", "t", 2) in counts
    assert all(d not in ("_SUCCESS", ".hidden", "") for d, _, _ in counts)


def test_repeated_lines_count_once(spark):
    lines = corpus_lines(spark, {"/c/a.txt": ["x y", "x"]})
    doubled = lines.unionByName(lines)
    assert rows(ops.term_counts(src.readable_lines(doubled))) == [("a", "x", 2), ("a", "y", 1)]


def test_filtered_scan_glob_and_recursion(spark):
    files = {"/data/corpus/a.txt": ["1"], "/data/corpus/b.TXT": ["2"], "/data/corpus/c.md": ["3"],
             "/data/corpus/archive/d.txt": ["4"], "/data/corpus/_e.txt": ["5"],
             "/data/other/f.txt": ["6"]}
    lines = corpus_lines(spark, files)
    deep = rows(src.filtered_scan(lines, "/data/corpus/", True, "*.txt"), "file_path")
    assert deep == [("/data/corpus/a.txt",), ("/data/corpus/archive/d.txt",)]
    flat = rows(src.filtered_scan(lines, "/data/corpus", False, "*.txt"), "file_path")
    assert flat == [("/data/corpus/a.txt",)]


def test_same_result_under_any_partitioning(spark):
    c = corpus(spark, FOUR_DOCS)
    base = rows(ops.tfidf(c))
    for n in (1, 3, 7):
        assert rows(ops.tfidf(c.repartition(n))) == base


def test_top_terms_break_ties_by_code_point(spark):
    weights = spark.createDataFrame(
        [("d", "b", 1.0), ("d", "a", 1.0), ("d", "B", 1.0), ("d", "z", 2.0), ("e", "q", 0.5)],
        "doc_id string, term string, tfidf double")
    got = rows(ops.top_terms(weights, 3))
    assert got == [("d", 1, "z", 2.0), ("d", 2, "B", 1.0), ("d", 3, "a", 1.0), ("e", 1, "q", 0.5)]


def test_statistics_and_sketches(spark):
    c = corpus(spark, FOUR_DOCS)
    stats = ops.corpus_statistics(c).first().asDict()
    assert stats == {"documents": 4, "lines": 4, "tokens": 15, "doc_term_pairs": 12,
                     "distinct_terms": 7, "max_df": 4, "at_tokens": 0}
    assert ops.approx_distinct_terms(c).first()[0] == 7
    frequent = dict(rows(ops.frequent_terms(c, 0.5)))
    assert frequent == {"all": 4, "x": 2, "z": 2}
    q = dict(rows(ops.document_length_quantiles(c)))
    assert q[0.5] in (3, 4) and q[0.99] == 4


def test_text_file_reader(spark, workdir):
    import os
    os.makedirs(f"{workdir}/in/sub")
    for name, body in {"a.txt": "x y\nx\n", "b.md": "y\n", "sub/c.txt": "z\n", "_SUCCESS": ""}.items():
        with open(f"{workdir}/in/{name}", "w") as fh:
            fh.write(body)
    flat = src.read_text_files(spark, [f"{workdir}/in"], recursive=False, glob="*.txt")
    assert rows(src.text_corpus(flat).groupBy("doc_id").count()) == [("a", 2)]
    deep = src.text_corpus(src.read_text_files(spark, [f"{workdir}/in"], recursive=True))
    assert rows(ops.term_counts(deep.withColumn("text", F.col("text")))) == [
        ("a", "x", 2), ("a", "y", 1), ("b", "y", 1), ("c", "z", 1)]


def test_skewed_document_without_broadcasts(spark):
    # A made-up corpus where one document holds a third of all lines.
    files = {f"/c/f{i}.txt": [f"w{i} common t{i % 7}"] for i in range(60)}
    files["/c/hot.txt"] = [f"h{j % 50} common hot" for j in range(30)]
    c = corpus(spark, files)
    want = rows(ops.tfidf(c))
    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256")
        got = rows(ops.tfidf(c))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == want


def test_a_hot_document_and_a_hot_term_are_joined_in_several_tasks(spark):
    # A made-up corpus with one long document, and one word that all documents hold.
    files = {f"/c/f{i}.txt": ["common"] for i in range(200)}
    files["/c/hot.txt"] = [" ".join(f"w{j}" for j in range(200))]
    counts = ops.term_counts(corpus(spark, files))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        task = F.spark_partition_id().alias("task")
        sized = ops.term_frequencies(counts).select("doc_id", task).distinct()
        assert sized.where("doc_id = 'hot'").count() == 11
        weighted = ops.tfidf_weights(counts, 201).select("term", task).distinct()
        assert weighted.where("term = 'common'").count() == 14
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_text_file_names_keep_plus_signs_and_spaces(spark, workdir):
    import os
    os.makedirs(f"{workdir}/names")
    for name in ("a+b.txt", "s p.txt", "a.b.txt", "noext", ".hidden", "_SUCCESS"):
        with open(f"{workdir}/names/{name}", "w") as fh:
            fh.write("word\n")
    docs = src.text_corpus(src.read_text_files(spark, [f"{workdir}/names"]))
    assert sorted(r["doc_id"] for r in docs.collect()) == ["a+b", "a.b", "noext", "s p"]


def test_scanning_several_roots_unions_them(spark, workdir):
    corpus_lines(spark, {"/c/p0/a.txt": ["x", "y"], "/c/p0/b.txt": ["z"]}).write.parquet(f"{workdir}/p0")
    corpus_lines(spark, {"/c/p1/c.txt": ["w"], "/c/p0/b.txt": ["z"]}).write.parquet(f"{workdir}/p1")
    got = rows(src.corpus_scan_paths(spark, f"{workdir}/p0", f"{workdir}/p1"), "file_path", "line_no")
    assert got == [("/c/p0/a.txt", 1), ("/c/p0/a.txt", 2), ("/c/p0/b.txt", 1), ("/c/p1/c.txt", 1)]


def test_tasks_that_tell_lines_apart_grow_with_the_scan(spark):
    files = {f"/c/{i}.txt": ["a line"] * 40 for i in range(60)} | {"/c/long.txt": ["a line"] * 5000}
    lines = corpus_lines(spark, files)
    for scans in (1, 3):
        dealt = src.readable_lines(lines.coalesce(scans))
        placed = rows(dealt.select("file_path", F.spark_partition_id().alias("task")).distinct())
        assert src.TASKS_PER_SCAN * scans / 2 < len({task for _, task in placed}) <= src.TASKS_PER_SCAN * scans
        tasks = Counter(path for path, _ in placed)
        assert tasks.pop("/c/long.txt") > 1 and set(tasks.values()) == {1}


def test_small_text_files_are_read_whole_and_split_like_large_ones(spark, workdir, monkeypatch):
    made_up = {"a.txt": b"x\r\ny\rz\n", "b.txt": b"\n\n", "c.txt": b"last\n\nend", "d.txt": b"a\r\r\nb\n\r",
               "mark.txt": b"\xef\xbb\xbfq\n\xef\xbb\xbfr", "only mark.txt": b"\xef\xbb\xbf", "z.txt.gz": gzip.compress(b"zip\n")}
    folder = Path(workdir) / "texts"
    folder.mkdir()
    for name, content in made_up.items():
        (folder / name).write_bytes(content)
    whole = src.read_text_files(spark, [str(folder)])
    assert "binaryFile" in whole._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(src, "WHOLE_FILE_BYTES", 0)
    by_line = src.read_text_files(spark, [str(folder)])
    assert rows(whole) == rows(by_line) and whole.count() == 15
    assert (str(folder / "mark.txt"), "q") in rows(whole)


def test_no_task_gets_a_large_share_of_a_long_scan_partition(spark):
    lines = spark.range(0, 20 * src.LINES_PER_TASK, 1, 1).selectExpr(
        "concat('/c/', id div 1000, '.txt') AS file_path", "id AS line_no", "'x' AS text")
    assert src.readable_lines(lines).rdd.getNumPartitions() == 20


def test_tasks_that_sum_and_join_counts_grow_with_the_scan(spark):
    files = {f"/c/{i}.txt": [f"a b{i % 7} c{j % 50} a" for j in range(60)] for i in range(40)}
    lines = corpus_lines(spark, files | {"/d/0.md": ["a more"] * 3}).coalesce(2)
    names = ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")
    before, results = {name: spark.conf.get(name) for name in names}, []
    try:
        spark.conf.set(names[1], -1)
        for partitions, least in ((100, 1), (3, 4 * src.TASKS_PER_SCAN // 3)):
            spark.conf.set(names[0], partitions)
            counts = ops.term_counts(src.readable_lines(lines))
            freqs = ops.term_frequencies(counts)
            for df in (counts, freqs):
                assert df.select(F.spark_partition_id()).distinct().count() >= least
            results.append((rows(counts), rows(freqs)))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert results[0] == results[1] and ("0", "a", 123) in results[0][0]
