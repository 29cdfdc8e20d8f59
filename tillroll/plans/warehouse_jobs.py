"""The star schema built from the raw feeds, and the load job.

:class:`SalesWarehouse` wires the readers, checks and builders into lazy
DataFrames. Apart from the lists of repeated ids, nothing runs until a result
is written or collected; Spark reuses the shared scans and shuffles inside one
plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality, warehouse
from tillroll.session import dataset_folder
from tillroll.sources import feeds
from tillroll.sources.store import TableStore

WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_store", "dim_date", "fact_sales",
                    "fact_transactions"]


class SalesWarehouse:
    """Lazy star schema over the feeds of one data folder.

    With ``loaded``, the dimensions and facts are read from that committed
    warehouse instead of being derived from the feeds again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded = loaded

    def _table(self, name: str, build):
        return self.loaded.read(name) if self.loaded is not None else build()

    # sales side
    @cached_property
    def sales_lines(self) -> DataFrame:
        return quality.distinct_sales_lines(feeds.sales_feed_text(self.spark, self.data_dir))

    @cached_property
    def annotated_sales(self) -> DataFrame:
        """The checked lines as delivered, repeats included: each table drops them from what it keeps of a line."""
        lines = feeds.sales_feed_text(self.spark, self.data_dir)
        return quality.annotate_sales_lines(quality.with_order_text(lines), lines)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._table("dim_customer", lambda: warehouse.dim_customer(self.annotated_sales))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table("dim_product", lambda: warehouse.dim_product(self.annotated_sales))

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._table("dim_store", lambda: warehouse.dim_store(self.annotated_sales))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: warehouse.dim_date(self.annotated_sales))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._table("fact_sales", lambda: warehouse.fact_sales(self.annotated_sales, self.dim_date))

    @cached_property
    def sales_quarantine(self) -> DataFrame:
        return quality.distinct_rows(quality.sales_quarantine(self.annotated_sales))

    # payment side
    @cached_property
    def payment_rows(self) -> DataFrame:
        return quality.distinct_payment_rows(feeds.payments_feed(self.spark, self.data_dir))

    @cached_property
    def annotated_payments(self) -> DataFrame:
        return quality.annotate_payment_rows(self.payment_rows, feeds.payments_feed(self.spark, self.data_dir))

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return self._table("fact_transactions", lambda: warehouse.fact_transactions(self.annotated_payments))

    @cached_property
    def payments_quarantine(self) -> DataFrame:
        return quality.payments_quarantine(self.annotated_payments)

    # live side
    @cached_property
    def live_rows(self) -> DataFrame:
        return quality.distinct_live_rows(feeds.live_sales(self.spark, self.data_dir))

    @cached_property
    def live_payment_rows(self) -> DataFrame:
        return quality.distinct_live_rows(feeds.live_payments(self.spark, self.data_dir))

    @cached_property
    def live_fk_report(self) -> DataFrame:
        return quality.foreign_key_check(self.live_rows, {
            "product_id": self.dim_product, "customer_id": self.dim_customer,
            "store_id": self.dim_store})

    @cached_property
    def live_batches(self) -> DataFrame:
        return quality.batch_check(self.live_rows, self.live_fk_report)

    @cached_property
    def extended_dim_date(self) -> DataFrame:
        return warehouse.extend_dim_date(self.dim_date, self.live_rows.select("order_date"))

    @cached_property
    def next_ids(self) -> DataFrame:
        return warehouse.next_ids(self.fact_sales, self.fact_transactions)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The warehouse for the feeds of ``data_dir`` as their files are now; changed files lead to a new one."""
    version = feeds.files_version(spark, *(feeds.table_path(data_dir, name) for name in ("sales_feed", "payments_feed")))
    return TableStore(spark, f"{dataset_folder(spark, data_dir, 'warehouse')}/{version}")


def build_warehouse(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load both feeds into the checked star schema, replacing it in one commit.

    Checks run inside the same plans as the tables: invalid lines go to the
    quarantine tables with their reasons and never reach a fact. The eight
    tables are written to a new version and published together; if any write
    fails the previous version stays current. Returns (table_name, row_count).
    """
    counts = load_tables(SalesWarehouse(spark, data_dir), store or warehouse_store(spark, data_dir))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def load_tables(wh: SalesWarehouse, store: TableStore) -> dict[str, int]:
    """Write the six tables and both quarantines of ``wh`` in one commit; returns their rows."""
    wh.annotated_sales.persist(StorageLevel.MEMORY_AND_DISK)
    wh.annotated_payments.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = wh.tables()
        tables["sales_quarantine"] = wh.sales_quarantine
        tables["payments_quarantine"] = wh.payments_quarantine
        counts = store.commit(replace=tables)
    finally:
        wh.annotated_sales.unpersist()
        wh.annotated_payments.unpersist()
    return {name: int(counts[name]) for name in tables}


ALL_LOADED_TABLES = WAREHOUSE_TABLES + ["sales_quarantine", "payments_quarantine"]


def ensure_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """The shared warehouse of ``data_dir``, loaded once and then reused until its files change.

    Jobs that only read the warehouse use it directly; jobs that change it
    work on a fork (see :meth:`TableStore.fork`).
    """
    store = warehouse_store(spark, data_dir)
    present = store.tables()
    if not all(t in present for t in ALL_LOADED_TABLES):
        build_warehouse(spark, data_dir, store)
    return store


def loaded_warehouse(spark: SparkSession, data_dir: str) -> SalesWarehouse:
    """The star schema of ``data_dir`` read from its loaded warehouse."""
    return SalesWarehouse(spark, data_dir, ensure_warehouse(spark, data_dir))
