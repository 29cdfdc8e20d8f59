"""Loads from CSV files and from one delivery after another."""

from __future__ import annotations

import csv
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans import csv_load, incremental
from tillroll.sources import feeds, schemas
from tillroll.sources.store import TableStore

SALES = csv_load.delivered(schemas.SALES_FEED).names
PAYMENTS = csv_load.delivered(schemas.PAYMENTS_FEED).names
# made-up sales and payments
SALE = {"transaction_id": "1", "order_date": "2024-01-02", "customer_id": "C1", "customer_name": " Ann, \"A\"\r\nLee ", "age": "30", "gender": "F", "city": "X",
        "product_id": "P1", "product_name": "Tea", "category": "Food", "brand": "B", "price": "2.50", "store_id": "S1", "store_name": "One", "region": "N",
        "quantity": "4", "discount": "0.10"}
PAYMENT = {"transaction_id": "1", "customer_id": "C1", "amount": "10.00", "payment_method": "e_wallet", "transaction_time": "2024-01-02 10:00:00.25", "is_fraud": "0"}


def write(path, columns, rows, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as out:
        file = csv.DictWriter(out, columns, extrasaction="ignore", **options)
        file.writeheader()
        file.writerows(rows)


def test_no_more_fields_are_read_than_headers_have(spark, tmp_path):
    # made-up files: a blank line before the header, and a header that goes on after a line break
    (tmp_path / "a").mkdir()
    (tmp_path / "a/1.csv").write_text('\nx,y,z\n1,"2,\n,,,,,",3\n')
    assert feeds._most_fields(spark, str(tmp_path / "a")) == 3
    (tmp_path / "a/2.csv").write_text('"x\nx",y,z,x\n1,2,3,4\n')
    assert feeds._most_fields(spark, str(tmp_path / "a")) == feeds.CSV_FIELDS + 1
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "xz"])
    lines, _ = feeds.csv_lines(spark, str(tmp_path), "a", schema)
    assert sorted((r.src_file, r.x, r.z) for r in lines.collect()) == [("a/1.csv", "1", "3"), ("a/2.csv", "4", "3")]


def test_every_line_of_every_file_is_accounted_for(spark, tmp_path):
    nulls = ["", *feeds.CSV_NULLS]
    write(tmp_path / "landing/a b+c.csv", SALES, [SALE, SALE | {"transaction_id": "2", "price": "free"}, SALE | {"transaction_id": "3", "order_date": "N/A"},
                                                   SALE | {"transaction_id": "4", "quantity": "-1"}, SALE | {"transaction_id": "4"}])
    write(tmp_path / "landing/2/reordered.csv", ["more", *reversed(SALES)], [SALE | {"transaction_id": str(10 + i), "brand": n, "price": n} for i, n in enumerate(nulls)], lineterminator="\n", quoting=csv.QUOTE_ALL)
    write(tmp_path / "landing/2/none.csv", SALES, [])
    write(tmp_path / "payments.csv", PAYMENTS, [PAYMENT, PAYMENT | {"transaction_id": "2", "amount": "NA"}, PAYMENT | {"transaction_id": "3", "is_fraud": "maybe"}])
    store = TableStore(spark, str(tmp_path / "warehouse"))
    got = {r.file: tuple(r)[1:] for r in csv_load.load_csv_files(spark, str(tmp_path), store).collect()}
    assert got == {"landing/a b+c.csv": (5, 1, 4, Decimal("10.00")), "landing/2/reordered.csv": (19, 19, 0, Decimal("0.00")),
                   "landing/2/none.csv": (0, 0, 0, Decimal("0.00")), "payments.csv": (3, 2, 1, Decimal("10.00"))}
    assert store.read("fact_sales").count() == 20 and store.read("fact_transactions").count() == 2
    reasons = {r.transaction_id: r.reasons for r in store.read("sales_quarantine").collect()}
    assert reasons == {2: ["price:unreadable"], 3: ["order_date:null"], 4: ["transaction_id:duplicate"]}
    name = store.read("dim_customer").first().name
    assert name == SALE["customer_name"]


def test_a_missing_file_or_column_fails_and_writes_nothing(spark, tmp_path):
    write(tmp_path / "landing/a.csv", SALES, [SALE])
    store = TableStore(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="payments.csv"):
        csv_load.load_csv_files(spark, str(tmp_path), store)
    write(tmp_path / "payments.csv", PAYMENTS, [PAYMENT])
    write(tmp_path / "landing/b.csv", SALES[1:], [SALE])
    with pytest.raises(ValueError, match="landing/b.csv.*transaction_id"):
        csv_load.load_csv_files(spark, str(tmp_path), store)
    assert not store.tables()


def test_any_split_of_the_deliveries_gives_the_same_sales(spark, tmp_path):
    rng = random.Random(4)
    typed = dict(SALE, age=30, price=Decimal("2.50"), discount=Decimal("0.10"))
    lines = []
    for n in range(60):  # ten sales with several versions each; some lines are not valid
        when = dt.datetime(2024, 1, 1 + rng.randrange(5))
        lines.append(tuple((typed | {
            "transaction_id": rng.choice([None, *range(10)]), "quantity": rng.choice([None, n]), "order_date": rng.choice(["2024-01-02"] * 5 + ["never"]),
            "src_file": f"f{when.day}", "src_line": n, "delivered_at": when})[c] for c in schemas.SALES_FEED.names))
    feed = spark.createDataFrame(lines, schemas.SALES_FEED)
    rows = [dict(zip(schemas.SALES_FEED.names, r)) for r in lines]
    good = [r for r in rows if r["transaction_id"] is not None and r["order_date"] != "never"]
    expected = {}
    for r in sorted(good, key=lambda r: (r["delivered_at"], r["src_file"], r["src_line"])):
        n = expected.get(r["transaction_id"], (0, 0))[1]
        expected[r["transaction_id"]] = (r["quantity"], n + 1)
    splits = [["true"], ["src_line % 2 = 1", "src_line % 2 = 0", "src_line % 3 = 0"], ["src_file > 'f3'", "src_file <= 'f3'", "true"]]
    for i, split in enumerate(splits):
        store = TableStore(spark, str(tmp_path / str(i)))
        for part in split:
            incremental.load_delivery(store, feed.where(part))
        got = {r.sale_id: (r.quantity, r.versions) for r in store.read(incremental.CURRENT).collect()}
        assert got == expected
        assert store.read(incremental.QUARANTINE).count() == len(rows) - len(good)
        assert store.read(incremental.CURRENT).where(~F.col("revenue").eqNullSafe(F.col("quantity") * F.lit(Decimal("2.50")))).count() == 0
