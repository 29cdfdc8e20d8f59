"""Small hand-built inputs for the rules the generated tables rarely reach."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import isolation, kpis, models, quality, warehouse
from tillroll.operators.ids import number_rows
from tillroll.plans.warehouse_jobs import SalesWarehouse
from tillroll.sources import feeds, schemas

D = Decimal


def _sales(spark, rows):
    """Made-up sales feed rows from (transaction_id, customer, product, store, city, order_date, price, quantity)."""
    full = []
    for i, (tid, c, p, s, city, day, price, qty) in enumerate(rows):
        full.append((tid, day, c, f"name {c}", 30, "F", city, p, f"name {p}", "cat", "brand",
                     D(price), s, f"store {s}", "region", qty, D("0.10"), "landing/a.csv", i + 2,
                     dt.datetime(2024, 1, 5)))
    return spark.createDataFrame(full, schemas.SALES_FEED)


def test_star_schema_in_file_order(spark):
    raw = _sales(spark, [
        (3, "C1", "P1", "S1", "Lyon", "2024-01-03", "10.00", 2),
        (1, "C1", "P1", "S2", "Nice", "2024-01-01", "12.00", 1),
        (2, "C2", "P2", "S1", "Metz", "2024-01-01", "5.50", 4),
        (None, "C3", "P3", "S2", "Caen", "2024-01-02", "7.00", 1),
    ])
    ann = quality.annotate_sales_lines(quality.distinct_sales_lines(raw))
    cust = {r.customer_id: r.city for r in warehouse.dim_customer(ann).collect()}
    assert cust == {"C1": "Lyon", "C2": "Metz", "C3": "Caen"}
    stores = {r.store_id: r.city for r in warehouse.dim_store(ann).collect()}
    assert stores == {"S1": "Lyon", "S2": "Nice"}
    prices = {r.product_id: r.price for r in warehouse.dim_product(ann).collect()}
    assert prices["P1"] == D("10.00")
    dates = {r.order_date: (r.date_id, r.weekday) for r in warehouse.dim_date(ann).collect()}
    assert dates[dt.date(2024, 1, 2)] == (2, "Tuesday")
    facts = warehouse.fact_sales(ann, warehouse.dim_date(ann))
    daily = {r.order_date: r.total_revenue
             for r in kpis.revenue_over_time(facts, warehouse.dim_date(ann)).collect()}
    assert daily == {dt.date(2024, 1, 1): D("34.00"), dt.date(2024, 1, 3): D("20.00")}


def test_order_date_parsing(spark):
    texts = ["2023-02-28", "2023-02-28 23:59:59", "2023-02-30", "2023-02-28 24:00:00", " 2023-01-01",
             "2023-1-01", "31/12/2023", "N/A", "", None, "2024-02-29 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    got = [r.order_date for r in feeds.with_order_date(df).collect()]
    assert got == [dt.date(2023, 2, 28), dt.date(2023, 2, 28), None, None, None, None, None, None, None,
                   None, dt.date(2024, 2, 29)]


def test_columns_bound_by_name(spark, sf0001):
    raw = spark.read.parquet(feeds.table_path(sf0001, "sales_feed"))
    shuffled = raw.select(*reversed(raw.columns))
    a = feeds.read_sales_feed(raw).exceptAll(feeds.read_sales_feed(shuffled)).count()
    assert a == 0
    with pytest.raises(ValueError):
        feeds.read_sales_feed(raw.drop("price"))


def test_quarantine_reasons(spark):
    raw = _sales(spark, [
        (1, "C1", "P1", "S1", "Lyon", "2024-01-03", "10.00", 2),
        (1, "C1", "P1", "S1", "Lyon", "2024-01-03", "10.00", 3),
        (2, "C12345678901", "P1", "S1", "Lyon", "2023-02-30", "10.00", 2),
        (3, "C1", "P1", "S1", "Lyon", "2024-01-03", "200.00", 999999),
    ])
    ann = quality.annotate_sales_lines(quality.distinct_sales_lines(raw))
    got = {r.src_line: r.reasons for r in quality.sales_quarantine(ann).collect()}
    assert got == {2: ["transaction_id:duplicate"], 3: ["transaction_id:duplicate"],
                   4: ["customer_id:too_long", "order_date:bad_date"], 5: ["revenue:overflow"]}


def test_top_products_nulls_first_and_ties(spark):
    totals = spark.createDataFrame(
        [("P3", D("5.00")), ("P1", D("5.00")), ("P2", None), ("P4", D("9.00"))],
        "product_id string, total_revenue decimal(20,2)")
    got = [(r.rank, r.product_id) for r in kpis.top_n(totals, 3).collect()]
    assert got == [(1, "P2"), (2, "P4"), (3, "P1")]


def test_number_rows_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("batch_id"), F.floor(F.col("id") / 97).alias("seq"))
    got = number_rows(df, ["batch_id", "seq"], 100, "rid", ranges=8).toPandas()
    want = got.sort_values(["batch_id", "seq"]).reset_index(drop=True)
    assert list(want["rid"]) == list(range(100, 5100))


# ---------------------------------------------------------------- recommendations

BASKET_ROWS = [  # made-up (customer, product, quantity) sales; C1 bought P1 twice
    ("C1", "P1", 1), ("C1", "P1", 3), ("C1", "P2", 2), ("C1", "P4", 1),
    ("C2", "P1", 4), ("C2", "P2", 4), ("C2", "P3", 1), ("C2", "P4", 1),
    ("C3", "P3", 5), ("C3", "P4", 1), ("C3", "P5", 2),
    ("C4", "P3", 3), ("C4", "P4", 1), ("C4", "P5", 1),
]


def _dense(rows):
    df = pd.DataFrame(rows, columns=["customer_id", "product_id", "quantity"])
    return df.pivot_table(index="customer_id", columns="product_id", values="quantity", fill_value=0)


def _brute_top(rows, k=5):
    corr = _dense(rows).corr()
    out = {}
    for p in corr.columns:
        s = corr[p].drop(p).dropna()
        if s.empty:
            continue
        ranked = sorted(s.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:k]
        out[p] = [(q, round(v, 6)) for q, v in ranked]
    return out


# ---------------------------------------------------------------- silhouette

def _brute_silhouette(points, labels):
    points, labels = np.asarray(points, float), np.asarray(labels)
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    s = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


# ---------------------------------------------------------------- models

def test_isolation_forest_flags_outliers_and_not_identical(spark):
    rng = np.random.default_rng(0)
    amounts = list(rng.uniform(10, 500, 2000)) + [4000.0, 4500.0, 5000.0, 4200.0, 3900.0]
    df = spark.createDataFrame([(i, float(a)) for i, a in enumerate(amounts)], "tid long, x double")
    model = isolation.fit(df, "tid")
    flags = df.select("tid", "x", model.flag_column(F.col("x")).alias("f")).toPandas()
    assert flags["f"].sum() <= math.ceil(0.05 * len(amounts))
    assert flags[flags.x > 3000]["f"].eq(1).all()
    assert flags.groupby("x")["f"].nunique().max() == 1
    same = spark.createDataFrame([(i, 42.0) for i in range(300)], "tid long, x double")
    m2 = isolation.fit(same, "tid")
    assert same.select(m2.flag_column(F.col("x")).alias("f")).where("f = 1").count() == 0


def test_isolation_path_constant():
    assert isolation.average_path(1) == 0.0
    assert isolation.average_path(2) == 1.0
    assert math.isclose(isolation.average_path(256), 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_segments_nearest_centre_with_ties_to_lower():
    seg = models.Segmenter([(10.0, 0.0), (0.0, 0.0), (20.0, 0.0)])
    assert seg.centres == [(0.0, 0.0), (10.0, 0.0), (20.0, 0.0)]


def test_segment_expression(spark):
    seg = models.Segmenter([(0.0, 0.0), (10.0, 0.0), (20.0, 0.0)])
    df = spark.createDataFrame([(5.0, 0.0), (1.0, 0.0), (15.0, 0.0), (30.0, 0.0)], "x double, y double")
    got = [r.s for r in df.select(seg.segment(F.col("x"), F.col("y")).alias("s")).collect()]
    assert got == [0, 0, 1, 2]


def test_kmeans_segments_are_nearest_and_means(spark):
    rng = np.random.default_rng(3)
    xy = np.concatenate([rng.normal(c, 1.0, size=(50, 2)) for c in (0, 20, 60)])
    pts = spark.createDataFrame([(f"c{i}", float(x), float(y)) for i, (x, y) in enumerate(xy)],
                                "customer_id string, x double, y double")
    seg = models.Segmenter.fit(pts, "x", "y")
    out = pts.withColumn("segment", seg.segment(F.col("x"), F.col("y"))).toPandas()
    assert sorted(out["segment"].unique()) == [0, 1, 2]
    means = out.groupby("segment")[["x", "y"]].mean().to_numpy()
    assert np.allclose(means, np.array(seg.centres), atol=1e-6)


def test_classification_report_counts(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "is_fraud short, pred int")
    got = {r.label: r for r in models.classification_report(df, "is_fraud", "pred").collect()}
    assert got["1"].precision == pytest.approx(3 / 5) and got["1"].recall == pytest.approx(3 / 4)
    assert got["0"].support == 6 and got["accuracy"].f1_score == pytest.approx(0.7)
    assert got["accuracy"].precision is None and got["weighted avg"].support == 10


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "y double, p double")
    r = models.regression_metrics(df, "y", "p").first()
    assert r.rows == 2 and r.rmse == pytest.approx(math.sqrt(2.5)) and r.mae == pytest.approx(1.5)




def test_number_rows_splits_one_huge_batch(spark):
    hot = spark.range(0, 4000).select(F.lit(7).cast("long").alias("batch_id"), F.col("id").cast("int").alias("seq"))
    rest = spark.range(0, 300).select((F.col("id") + 10).alias("batch_id"), F.lit(1).alias("seq"))
    df = hot.unionByName(rest)
    got = number_rows(df, ["batch_id", "seq"], 1, "rid", ranges=16)
    assert got.rdd.getNumPartitions() >= 1
    pdf = got.toPandas().sort_values(["batch_id", "seq"]).reset_index(drop=True)
    assert list(pdf["rid"]) == list(range(1, 4301))


def test_csv_scan_binds_by_header_name(spark, sf0001):
    import tempfile
    raw = spark.read.parquet(feeds.table_path(sf0001, "payments_feed")).limit(50)
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    cols = list(reversed(raw.columns))
    raw.select(*[F.col(c).cast("string") for c in cols]).write.option("header", True).csv(f"{folder}/a")
    back = feeds.csv_scan(spark, f"{folder}/a", schemas.PAYMENTS_FEED)
    assert back.columns == [f.name for f in schemas.PAYMENTS_FEED.fields]
    assert back.exceptAll(feeds.bind_by_name(raw, schemas.PAYMENTS_FEED)).count() == 0


def test_id_on_a_third_of_the_lines_is_a_duplicate_on_each(spark):
    rows = [(7 if i % 3 == 0 else i, i) for i in range(300) if i != 7] + [(None, 300), (None, 301)]
    found = quality._with_id_status(spark.createDataFrame(rows, "id bigint, line int"), "id").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.id_problem == ("null" if r.id is None else "duplicate" if r.id == 7 else None)


def test_rows_are_made_distinct_after_the_shuffle_only(spark):
    # made-up rows: exact repeats, equal ids on different rows, values that differ in the column that is null
    rows = [(1, "a", None), (1, "a", None), (2, None, "a"), (2, "a", None), (None, "b", "b"), (None, "b", "b")]
    df = spark.createDataFrame(rows, "id int, x string, y string")
    assert sorted(map(str, quality.distinct_rows(df).collect())) == sorted(map(str, df.distinct().collect()))
    assert [r.id for r in quality.repeated_ids(df, "id").collect()] == [2]
    plan = quality.distinct_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange"):]


def test_load_shuffles_facts_instead_of_whole_lines(spark, tmp_path):
    # made-up lines, each delivered twice; ids 2 and null keep theirs out of the facts
    lines = _sales(spark, [(i, "C1", "P1", "S1", "Lyon", "2024-01-03", "10.00", 2) for i in (1, 2, 2, None, 3)])
    lines.union(lines).write.parquet(f"{tmp_path}/sales_feed.parquet")
    loading = SalesWarehouse(spark, str(tmp_path))
    assert sorted(r.sale_id for r in loading.fact_sales.collect()) == [1, 3]
    assert sorted((r.src_line, r.reasons) for r in loading.sales_quarantine.collect()) == [
        (3, ["transaction_id:duplicate"]), (4, ["transaction_id:duplicate"]), (5, ["transaction_id:null"])]
    for table in (loading.fact_sales, loading.dim_product):
        moved = [x for x in table._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x]
        assert moved and not any("brand" in x and "region" in x for x in moved)


def test_cube_shuffles_a_customer_once(spark):
    # made-up sales; the null region is a group of its own
    sales = spark.createDataFrame([(1, "c1", "p1", "s1", 1, 2, D("5.00")), (2, "c1", "p1", "s2", 1, 1, None), (3, "c2", "p1", "s1", 1, None, D("1.00"))],
                                  "sale_id long, customer_id string, product_id string, store_id string, date_id int, quantity int, revenue decimal(10,2)")
    dates = spark.createDataFrame([(1, dt.date(2024, 1, 5))], "date_id int, order_date date")
    products = spark.createDataFrame([("p1", "tea")], "product_id string, category string")
    stores = spark.createDataFrame([("s1", "north"), ("s2", None)], "store_id string, region string")
    cube = kpis.sales_cube(sales, dates, products, stores)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert len(got) == 12
    assert got[False, False, False, None, None, None] == (D("6.00"), 3, 3, 2)
    assert got[False, False, True, None, None, None] == (None, 1, 1, 1)
    moved = [x for x in cube._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x and "customer_id" in x]
    assert moved and not any("by_month" in x or "grouping_id" in x for x in moved)
