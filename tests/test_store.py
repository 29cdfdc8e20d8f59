"""The versioned table store publishes several tables together, or none."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import queries
from tillroll.plans.model_jobs import KMEANS_MODEL, ModelStore
from tillroll.plans.warehouse_jobs import build_warehouse
from tillroll.session import new_run_id
from tillroll.sources.feeds import table_path
from tillroll.sources.store import TableStore


def test_failed_commit_keeps_previous_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    store.commit(replace={"a": spark.range(3), "b": spark.range(5)})
    # the second table fails while it is written (division by zero at run time)
    bad = spark.range(4).select((F.col("id") / F.lit(0)).alias("id"))
    with pytest.raises(Exception):
        store.commit(replace={"a": spark.range(10), "b": bad})
    assert store.read("a").count() == 3
    assert store.read("b").count() == 5


def test_appends_follow_the_latest_replacement(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    store.commit(replace={"facts": spark.range(3)})
    store.commit(append={"facts": spark.range(100, 102)})
    assert store.read("facts").count() == 5
    store.commit(replace={"facts": spark.range(1)})
    assert store.read("facts").count() == 1


def test_append_that_began_before_a_replacement_but_ended_after_it_stays(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    began_first, began_second = new_run_id(), new_run_id()
    store.commit(replace={"facts": spark.range(3)}, run_id=began_second)
    store.commit(append={"facts": spark.range(100, 102)}, run_id=began_first)
    assert store.read("facts").count() == 5


def test_fork_leaves_the_original_unchanged(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    store.commit(replace={"facts": spark.range(3)})
    fork = store.fork(tempfile.mkdtemp(prefix="tillroll-fork-") + "/f")
    fork.commit(append={"facts": spark.range(10, 12)})
    assert fork.read("facts").count() == 5
    assert store.read("facts").count() == 3


def test_named_work_is_committed_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    for _ in range(2):
        store.commit(append={"facts": spark.range(3)}, once="delivery 1")
    assert store.read("facts").count() == 3 and store.committed("delivery 1") and not store.committed("delivery 2")


def test_a_file_added_to_a_loaded_folder_is_loaded(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tillroll-landing-")
    for name in ("sales_feed", "payments_feed"):
        rows = spark.read.parquet(table_path(sf0001, name))
        rows.where("transaction_id % 2 = 0").write.parquet(table_path(folder, name))
    total = lambda: queries.revenue_over_time(spark, folder).agg(F.sum("total_revenue")).first()[0]
    half, model = total(), ModelStore(spark, folder).segmenter(KMEANS_MODEL).centres
    spark.read.parquet(table_path(sf0001, "sales_feed")).where("NOT transaction_id % 2 <=> 0").write.mode("append").parquet(table_path(folder, "sales_feed"))
    assert half < total() == queries.revenue_over_time(spark, sf0001).agg(F.sum("total_revenue")).first()[0]
    assert ModelStore(spark, folder).segmenter(KMEANS_MODEL).centres != model


def test_missing_table_fails(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_models_follow_the_warehouse_and_a_failed_save_leaves_the_old_one(spark, sf0001):
    first = ModelStore(spark, sf0001)
    old = first.segmenter(KMEANS_MODEL)

    def fail(folder):
        raise OSError("disk full")

    with pytest.raises(OSError):
        first._save(KMEANS_MODEL, fail)
    assert first.load_segmenter(KMEANS_MODEL).centres == old.centres
    build_warehouse(spark, sf0001)
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, sf0001).load_segmenter(KMEANS_MODEL)
