"""Streams split into several micro-batches, stopped and restarted, equal the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.plans import queries, stream_jobs
from tillroll.plans.model_jobs import ModelStore
from tillroll.plans.warehouse_jobs import build_warehouse
from tillroll.sources.feeds import table_path
from tillroll.sources.store import TableStore
from tillroll.streaming import live, scoring
from tillroll.streaming.sources import table_stream
from tillroll.sources import schemas


def _split_by_batch(spark, src: str, out: str, parts: int, redeliver: bool = True) -> None:
    """Write the live table as several files, one per range of batches, plus a redelivered copy."""
    df = spark.read.parquet(src)
    df = df.withColumn("part", F.pmod(F.col("batch_id"), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{out}/landing-{p:02d}")
    if redeliver:
        df.where(F.col("part") == 0).drop("part").coalesce(1).write.parquet(f"{out}/landing-{parts:02d}")


def _stage(spark, sf: str, table: str, parts: int) -> str:
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    _split_by_batch(spark, table_path(sf, table), f"{root}/files", parts)
    flat = f"{root}/flat"
    os.makedirs(flat)
    for d in sorted(os.listdir(f"{root}/files")):
        for f in os.listdir(f"{root}/files/{d}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/files/{d}/{f}", f"{flat}/{d}-{f}")
    return flat


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(cols).collect())


def test_a_table_of_several_files_streams_whole(spark, sf0001):
    folder = f"{tempfile.mkdtemp(prefix='tillroll-folder-')}/live_sales.parquet"
    table = spark.read.parquet(table_path(sf0001, "live_sales"))
    table.repartition(3).write.parquet(folder)
    for location in (folder, table_path(sf0001, "live_sales")):
        stream = table_stream(spark, location, schemas.LIVE_SALES)
        run = stream.writeStream.format("memory").queryName("rows_seen").trigger(availableNow=True).start()
        run.awaitTermination()
        assert spark.table("rows_seen").count() == table.count()


def test_scoring_stream_matches_batch_scoring(spark, sf0001):
    streamed = stream_jobs.stream_scoring(spark, sf0001)
    batch_sales = {r.request_id: r.predicted_revenue for r in queries.predict_sales(spark, sf0001).collect()}
    batch_fraud = {r.request_id: r.fraud for r in queries.detect_fraud(spark, sf0001).collect()}
    rows = streamed.collect()
    assert len(rows) == len({r.request_id for r in rows})
    for r in rows:
        if r.request_id in batch_sales:
            assert r.status == "ok" and r.predicted_revenue == batch_sales[r.request_id]
        elif r.request_id in batch_fraud:
            assert r.status == "ok" and r.fraud == batch_fraud[r.request_id]
        else:
            assert r.status == "rejected" and r.predicted_revenue is None and r.fraud is None


def test_live_payment_flags_do_not_depend_on_micro_batches(spark, sf0001):
    flat = _stage(spark, sf0001, "live_payments", 3)
    store = ModelStore(spark, sf0001)
    store.fraud_model()
    model = store.load_fraud_model()
    root = tempfile.mkdtemp(prefix="tillroll-flags-")
    stream = table_stream(spark, flat, schemas.LIVE_PAYMENTS, max_files_per_trigger=1)
    scoring.run_to_files(scoring.flag_payments(stream, model), f"{root}/out", f"{root}/ck")
    pieces = spark.read.parquet(f"{root}/out")
    whole = stream_jobs.stream_score_live_payments(spark, sf0001)
    cols = ["batch_id", "batch_seq", "amount", "is_fraud", "fraud"]
    assert _rows(pieces, cols) == _rows(whole, cols)


def test_watermarked_fraud_drops_payments_after_their_day_closed(spark):
    import datetime as dt
    import time
    from decimal import Decimal
    root = tempfile.mkdtemp(prefix="tillroll-late-")
    t = dt.datetime

    def rows(items):
        return spark.createDataFrame(items, schemas.PAYMENTS_FEED)

    # made-up payments in three deliveries: two days of traffic, a later day that closes
    # the first one, then a payment for the first day that lands after it closed
    deliveries = [
        rows([(1, "C1", Decimal("10.00"), "credit_card", t(2025, 1, 1, 10), 1, t(2025, 1, 1, 10)),
              (2, "C1", Decimal("10.00"), "credit_card", t(2025, 1, 5, 10), 0, t(2025, 1, 5, 10))]),
        rows([(4, "C2", Decimal("20.00"), "credit_card", t(2025, 1, 9, 11), 0, t(2025, 1, 9, 11))]),
        rows([(3, "C2", Decimal("20.00"), "credit_card", t(2025, 1, 1, 11), 1, t(2025, 1, 10, 9))]),
    ]
    flat = f"{root}/flat"
    os.makedirs(flat)
    for i, df in enumerate(deliveries):
        df.coalesce(1).write.parquet(f"{root}/in/{i}")
        for f in os.listdir(f"{root}/in/{i}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/in/{i}/{f}", f"{flat}/{i}-{f}")
        time.sleep(1.1)
    stream = table_stream(spark, flat, schemas.PAYMENTS_FEED, max_files_per_trigger=1)
    scoring.run_to_files(scoring.daily_frauds_with_lateness(stream), f"{root}/out", f"{root}/ck")
    got = {r.txn_date: r.fraud_count for r in spark.read.parquet(f"{root}/out").collect()}
    assert got[dt.date(2025, 1, 1)] == 1


def test_views_survive_compaction(spark, sf0001, monkeypatch):
    from tillroll.operators import kpis
    from tillroll.streaming import live as live_module
    monkeypatch.setattr(live_module, "COMPACT_EVERY", 2)
    flat = _stage(spark, sf0001, "live_sales", 5)
    root = tempfile.mkdtemp(prefix="tillroll-compact-")
    store = TableStore(spark, f"{root}/warehouse")
    build_warehouse(spark, sf0001, store)
    handler = stream_jobs.ingest_sales(spark, sf0001, root, source=flat, max_files=1)
    streamed = handler.views["revenue_by_date"].current(spark)
    expected = kpis.revenue_over_time(store.read("fact_sales"), store.read("dim_date"))
    assert _rows(streamed, ["order_date", "total_revenue"]) == _rows(expected, ["order_date", "total_revenue"])
    assert os.path.isdir(f"{root}/live/views/revenue_by_date/snap")


def test_batches_that_arrive_in_pieces_are_decided_whole(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillroll-pieces-")
    store = TableStore(spark, f"{root}/warehouse")
    build_warehouse(spark, sf0001, store)
    loaded = store.read("fact_sales").agg(F.max("sale_id")).first()[0]
    rows = spark.read.parquet(table_path(sf0001, "live_sales"))
    landing = f"{root}/landing"
    rows.where("batch_seq % 2 = 0").coalesce(1).write.parquet(landing)
    waiting = stream_jobs.ingest_sales(spark, sf0001, root, source=landing, ended=False)
    assert waiting.facts() is None or waiting.facts().isEmpty()
    # the stream stops here and resumes with the other half, some of it delivered twice
    for _ in range(2):
        rows.where("batch_seq % 2 = 1").coalesce(1).write.mode("append").parquet(landing)
    done = stream_jobs.ingest_sales(spark, sf0001, root, source=landing, max_files=1)
    got = done.batch_ranges().collect()
    expected = {r.batch_id: (r.rows, r.accepted) for r in queries.live_batch_check(spark, sf0001).collect()}
    assert {r.batch_id: (r.rows, r.accepted) for r in got} == expected
    assert len(set(a for _, a in expected.values())) == 2 or all(a for _, a in expected.values())
    ranges = sorted((r.first_sale_id, r.last_sale_id, r.rows) for r in got if r.accepted)
    assert all(last - first + 1 == n for first, last, n in ranges)
    assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    assert ranges[0][0] == loaded + 1
    assert all(r.first_sale_id is None for r in got if not r.accepted)


def test_incomplete_batch_is_decided_at_the_end_and_bad_late_row_rejects_it(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillroll-partial-")
    build_warehouse(spark, sf0001, TableStore(spark, f"{root}/warehouse"))
    good = {r.batch_id for r in queries.live_batch_check(spark, sf0001).where("accepted").limit(2).collect()}
    rows = spark.read.parquet(table_path(sf0001, "live_sales")).where(F.col("batch_id").isin(*good)).dropDuplicates()
    bad = min(good)
    # made up for the test: the last row of one batch names a product that does not exist
    unknown = F.when((F.col("batch_id") == bad) & (F.col("batch_seq") == 7), "P9999999").otherwise(F.col("product_id"))
    rows = rows.withColumn("product_id", unknown)
    landing = f"{root}/landing"
    for part in ("batch_seq < 5", "batch_seq BETWEEN 5 AND 7"):  # fewer rows than a whole batch
        rows.where(part).coalesce(1).write.mode("append").parquet(landing)
    done = stream_jobs.ingest_sales(spark, sf0001, root, source=landing, max_files=1)
    assert {r.batch_id: r.accepted for r in done.batch_ranges().collect()} == {b: b != bad for b in good}
    assert {r.batch_id for r in done.facts().collect()} == good - {bad}


def test_daily_frauds_count_repeats_once_and_show_open_days(spark):
    import datetime as dt
    from decimal import Decimal
    folder = tempfile.mkdtemp(prefix="tillroll-open-day-")
    # made-up payments: one day with an exact repeat, and a later day that is still open
    first = (1, "C1", Decimal("10.00"), "credit_card", dt.datetime(2025, 1, 1, 10), 1, dt.datetime(2025, 1, 1, 10))
    last = (2, "C1", Decimal("10.00"), "credit_card", dt.datetime(2025, 1, 5, 10), 1, dt.datetime(2025, 1, 5, 10))
    spark.createDataFrame([first, first, last], schemas.PAYMENTS_FEED).write.parquet(f"{folder}/in")
    stream = table_stream(spark, f"{folder}/in", schemas.PAYMENTS_FEED)
    got = scoring.run_daily_frauds(stream, f"{folder}/out", f"{folder}/checkpoint").collect()
    assert {r.txn_date: r.fraud_count for r in got} == {dt.date(2025, 1, 1): 1, dt.date(2025, 1, 5): 1}


def test_live_rows_are_in_the_facts_and_a_replay_adds_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillroll-replay-")
    store = TableStore(spark, f"{root}/warehouse")
    build_warehouse(spark, sf0001, store)
    before = store.read("fact_sales").count()
    handler = live.LiveSalesIngest(store, f"{root}/live")
    rows = spark.read.parquet(table_path(sf0001, "live_sales")).distinct()
    handler(rows.where("batch_id % 2 = 0"), 0)
    half = sorted(map(tuple, store.read("fact_sales").collect()))
    served = _rows(store.read("revenue_over_time"), ["order_date", "total_revenue"])
    assert len(half) == before + handler.facts().count() > before
    # the stream failed before it noted that this micro-batch was done, and repeats it after a restart
    live.LiveSalesIngest(store, f"{root}/live")(rows.where("batch_id % 2 = 0"), 0)
    assert sorted(map(tuple, store.read("fact_sales").collect())) == half
    assert _rows(store.read("revenue_over_time"), ["order_date", "total_revenue"]) == served
    handler(rows.where("batch_id % 2 = 1"), 1)
    assert store.read("fact_sales").count() == before + handler.facts().count() > len(half)
    assert _rows(store.read("revenue_over_time"), ["order_date", "total_revenue"]) != served  # seen between micro-batches
    dates = [r.order_date for r in store.read("dim_date").collect()]
    assert len(dates) == len(set(dates))


def test_sales_and_payments_of_a_batch_are_committed_together(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillroll-pairs-")
    store = TableStore(spark, f"{root}/warehouse")
    build_warehouse(spark, sf0001, store)
    loaded = store.read("fact_sales").count(), store.read("fact_transactions").count()
    top = [store.read(t).agg(F.max(c)).first()[0] for t, c in (("fact_sales", "sale_id"), ("fact_transactions", "transaction_id"))]
    sales, payments = (spark.read.parquet(table_path(sf0001, t)).dropDuplicates(["batch_id", "batch_seq"]) for t in ("live_sales", "live_payments"))
    rows = live.with_payments(sales, payments).persist()
    expected = {r.batch_id: (r.rows, r.accepted) for r in queries.live_batch_check(spark, sf0001).collect()}
    # payments run ahead; then the stream stops and resumes with most sales, and the last ones come too late for whole batches
    late = (F.col("batch_seq") == 3) & (F.col("batch_id") % 5 == 0)
    ingest = lambda: live.LiveBatchIngest(store, f"{root}/live")
    ingest()(rows.where("payment IS NOT NULL"), 0)
    assert (store.read("fact_sales").count(), store.read("fact_transactions").count()) == loaded
    for _ in range(2):  # the second time is a replay
        ingest()(rows.where(F.col("sale").isNotNull() & ~late), 1)
    between = store.read("fact_sales").count() - loaded[0], store.read("fact_transactions").count() - loaded[1]
    assert between[0] == between[1] > 0
    ingest()(rows.where(F.col("sale").isNotNull() & late), 2)
    ingest().finish()
    got = ingest().report().collect()
    assert {r.batch_id: (r.sales, r.accepted) for r in got} == expected and len(got) == len(expected)
    for n, first, last, before in (("sales", "first_sale_id", "last_sale_id", top[0]), ("payments", "first_transaction_id", "last_transaction_id", top[1])):
        ranges = sorted((r[first], r[last], r[n]) for r in got if r.accepted)
        assert ranges[0][0] == before + 1 and all(b - a + 1 == k for a, b, k in ranges)
        assert all(x[1] + 1 == y[0] for x, y in zip(ranges, ranges[1:]))
        assert all(r[first] is None for r in got if not r.accepted)
    grown = sum(r.sales for r in got if r.accepted)
    assert (store.read("fact_sales").count(), store.read("fact_transactions").count()) == (loaded[0] + grown, loaded[1] + grown)


def test_rows_of_the_stream_are_computed_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    def run(name, schema, handler):
        keys = ["batch_id", "batch_seq"]
        handler.begin()
        stream = live.deduplicated(table_stream(spark, table_path(sf0001, name), schema), keys)
        before = seen.value
        live.run_available(stream.mapInPandas(counted, stream.schema), handler, f"{root}/checkpoints/{name}")
        assert seen.value - before == spark.read.parquet(table_path(sf0001, name)).dropDuplicates(keys).count()

    root = tempfile.mkdtemp(prefix="tillroll-once-")
    store = stream_jobs._loaded_store(spark, sf0001, root)
    run("live_sales", schemas.LIVE_SALES, live.LiveSalesIngest(store, f"{root}/live"))
    decisions = queries.live_batch_check(spark, sf0001)
    run("live_payments", schemas.LIVE_PAYMENTS, live.LivePaymentsIngest(store, f"{root}/live_payments", decisions))
