from __future__ import annotations

import os

from support import rows
from tessera.streaming.count_store import COUNTS_SCHEMA, CountStore, latest_counts


def add(store, batch, *counts):
    store.add(store.spark.createDataFrame(counts, "doc_id string, term string, n long"), batch)


def data_folders(store):
    return len(os.listdir(f"{store.root}/data"))


def test_readers_keep_what_they_opened_while_batches_are_merged(spark, workdir):
    store = CountStore(spark, f"{workdir}/counts", fan_in=10)
    assert rows(store.open().counts()) == []
    add(store, 0, ("a", "x", 1), ("a", "y", 1))
    first = store.open()
    add(store, 1, ("a", "x", 3))
    second = store.open()
    add(store, 2, ("b", "x", 1))
    store.merge_all()
    assert len(store.folders()) == 1 and data_folders(store) == 3  # batch 2 had no reader
    assert rows(first.counts()) == [("a", "x", 1), ("a", "y", 1)]
    assert rows(second.counts()) == [("a", "x", 3), ("a", "y", 1)]
    first.close()
    assert store.remove_unused() == []  # the second reader still needs both
    second.close()
    assert len(store.remove_unused()) == 2 and data_folders(store) == 1
    with store.open() as reader:
        assert rows(reader.counts()) == [("a", "x", 3), ("a", "y", 1), ("b", "x", 1)]


def test_folders_stay_few_as_batches_arrive(spark, workdir):
    store = CountStore(spark, f"{workdir}/counts", fan_in=2)
    for batch in range(7):
        add(store, batch, ("a", "x", batch + 1), (f"d{batch}", "x", 1))
        assert len(store.folders()) == (batch + 1).bit_count() == data_folders(store)
    with store.open() as reader:
        assert rows(reader.counts()) == [("a", "x", 7)] + [(f"d{i}", "x", 1) for i in range(7)]


def test_a_replayed_batch_counts_once_and_others_files_stay(spark, workdir):
    add(CountStore(spark, f"{workdir}/counts"), 0, ("a", "x", 1))
    store = CountStore(spark, f"{workdir}/counts")  # after a stop
    add(store, 0, ("a", "x", 1))
    add(store, 1, ("a", "x", 2))
    store.merge_all()
    assert rows(store.open().counts()) == [("a", "x", 2)]
    assert data_folders(store) == 2  # the first run's folder isn't this run's to remove


def test_latest_counts_are_found_without_sorting(spark):
    stored = spark.createDataFrame([("a", "x", 1, 0), ("a", "x", 3, 2), ("a", "x", 2, 1), ("a", None, 1, 0)], COUNTS_SCHEMA)
    latest = latest_counts(stored)
    assert rows(latest.where("term = 'x'")) == [("a", "x", 3, 2)] and latest.count() == 2
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()
