"""Appending live batches as they stream in, and keeping dashboard views current.

Restart safety: the stream drops redelivered rows with Spark's stateful
``dropDuplicates`` on (batch_id, batch_seq), whose state is checkpointed. Each
micro-batch (epoch e) then writes everything it produces into ``epoch=e``
partitions with dynamic partition overwrite, and computes only from epochs
before e. A micro-batch replayed after a failure therefore rewrites exactly
the same rows, and readers that take all epochs never see a row twice.

A micro-batch is written out before it is worked on, because every further
pass over the stream's own rows would go through the state store again.

The rows of an epoch enter the warehouse's facts in one commit that is named
after it, so a replay adds nothing.

Views are keyed running totals: they start from the totals of the facts, read
once, and an epoch writes the new totals of the keys it touched. The current
total of a key is its row in the latest epoch. Small views are also published
to the warehouse after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis, quality, warehouse
from tillroll.operators.ids import number_rows
from tillroll.sources.schemas import DIM_DATE_COLUMNS, FACT_SALES_COLUMNS, FACT_TRANSACTIONS_COLUMNS
from tillroll.sources.store import TableStore, materialize


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All committed epochs of a table, or those before ``before``; None if nothing yet."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df if before is None else df.where(F.col("epoch") < before)


def epoch_rows(path: str, epoch: int, written: DataFrame) -> DataFrame:
    """The rows epoch ``epoch`` wrote under ``path``; none when it wrote nothing."""
    done = read_epochs(written.sparkSession, path)
    if done is None:
        return written.limit(0)
    return done.where(F.col("epoch") == epoch).drop("epoch")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest epoch."""
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    packed = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch")).alias("v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def add_nullable(a: Column, b: Column) -> Column:
    """a + b where a missing side counts as nothing; null only if both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# Epoch of what a stream found when it began.
START = -1
# Epochs between compactions of a view's change log into a snapshot.
COMPACT_EVERY = 32
# Rows that the live source puts into one sales batch.
BATCH_ROWS = 10


class KeyedTotals:
    """Running sums per key over the facts and the live rows, stored per epoch.

    ``log/epoch=e`` holds the new totals of the keys epoch e touched. Every
    ``COMPACT_EVERY`` epochs the latest row of every key is written to
    ``snap/epoch=e`` and recorded in ``snaps``, so reading the state means one
    snapshot plus the log since, not the whole history.
    """

    def __init__(self, path: str, keys: list[str], sums: dict[str, Column]):
        self.path, self.keys, self.sums = path, keys, sums

    def _state(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        ledger = read_epochs(spark, f"{self.path}/snaps", before)
        last = None if ledger is None else ledger.agg(F.max("epoch")).first()[0]
        log = read_epochs(spark, f"{self.path}/log", before)
        if last is not None:
            snap = read_epochs(spark, f"{self.path}/snap").where(F.col("epoch") == last)
            log = snap if log is None else snap.unionByName(log.where(F.col("epoch") > last))
        return log

    def seed(self, totals: DataFrame) -> None:
        """Begin with the totals of the rows that are there already."""
        write_epoch(totals.select(*self.keys, *self.sums), f"{self.path}/snap", START)
        write_epoch(totals.sparkSession.range(1).select(F.lit(True).alias("done")), f"{self.path}/snaps", START)

    def update(self, rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        delta = rows.groupBy(*self.keys).agg(*[expr.alias(name) for name, expr in self.sums.items()])
        before = self._state(spark, epoch)
        if before is not None:
            touched = before.join(delta.select(*self.keys), self.keys, "left_semi")
            prev = latest_per_key(touched, self.keys)
            p = prev.select(*self.keys, *[F.col(c).alias(f"p_{c}") for c in self.sums])
            types = {f.name: f.dataType for f in delta.schema.fields}
            delta = (delta.join(p, self.keys, "left")
                     .select(*self.keys, *[add_nullable(F.col(c), F.col(f"p_{c}")).cast(types[c]).alias(c)
                                           for c in self.sums]))
        write_epoch(delta, f"{self.path}/log", epoch)
        state = self._state(spark, epoch + 1) if epoch and epoch % COMPACT_EVERY == 0 else None
        if state is not None:
            write_epoch(latest_per_key(state, self.keys), f"{self.path}/snap", epoch)
            write_epoch(spark.range(1).select(F.lit(True).alias("done")), f"{self.path}/snaps", epoch)

    def current(self, spark: SparkSession) -> DataFrame | None:
        state = self._state(spark, None)
        return None if state is None else latest_per_key(state, self.keys)


def top_id(spark: SparkSession, path: str, before: int) -> int | None:
    """The largest id given out before epoch ``before``, from one summary row per epoch."""
    return read_epochs(spark, path, before).agg(F.max("top")).first()[0]


class LiveSalesIngest:
    """foreachBatch handler appending accepted live sales to a committed warehouse.

    ``store`` holds the committed warehouse; its dimensions decide which keys
    are known. Accepted rows are appended to its ``fact_sales``, together with
    the dates that ``dim_date`` lacks, in one commit per micro-batch; the views
    ``revenue_over_time`` and ``top_products`` are replaced after it. No other
    job may number sales in this store meanwhile. Kept under ``root``:
    ``facts`` (the appended rows with batch_id, batch_seq and order_date),
    ``batches`` (per-batch decisions) and the running ``views``.

    A batch is decided as a whole once ``batch_rows`` of its rows have
    arrived. Until then its rows are kept in ``waiting``; ``finish`` decides
    what is left when the input has ended. Micro-batch n of the stream is
    epoch 2n, which leaves an epoch of its own for ``finish``.
    """

    def __init__(self, store: TableStore, root: str, batch_rows: int = BATCH_ROWS):
        self.store = store
        self.root = root.rstrip("/")
        self.batch_rows = batch_rows
        self.views = {
            "revenue_by_date": KeyedTotals(f"{self.root}/views/revenue_by_date", ["order_date"],
                                           {"total_revenue": F.sum("revenue").cast("decimal(20,2)")}),
            "revenue_by_product": KeyedTotals(f"{self.root}/views/revenue_by_product", ["product_id"],
                                              {"total_revenue": F.sum("revenue").cast("decimal(20,2)")}),
            "spend_by_customer": KeyedTotals(f"{self.root}/views/spend_by_customer", ["customer_id"],
                                             {"total_spent": F.sum("revenue").cast("decimal(20,2)"),
                                              "frequency": F.count(F.lit(1))}),
        }

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def begin(self) -> None:
        """Read the facts once, for the largest id and the views' first totals; a resumed stream has them already."""
        spark = self.store.spark
        if read_epochs(spark, self.path("summary"), START + 1) is not None:
            return
        sales = self.store.read("fact_sales")
        self.views["revenue_by_date"].seed(kpis.revenue_over_time(sales, self.store.read("dim_date")))
        self.views["revenue_by_product"].seed(kpis.product_revenue(sales))
        self.views["spend_by_customer"].seed(kpis.customer_spend_frequency(sales))
        self.publish(START)
        first = F.coalesce(F.max("sale_id"), F.lit(warehouse.FIRST_SALE_ID - 1))
        write_epoch(sales.agg(first.alias("top")), self.path("summary"), START)

    def publish(self, epoch: int) -> None:
        """Replace the served views by their current state."""
        current = lambda name: self.views[name].current(self.store.spark)
        self.store.commit(replace={
            "revenue_over_time": current("revenue_by_date").coalesce(1),
            "top_products": kpis.top_n(current("revenue_by_product")),
        }, once=f"{self.root}/views/{epoch}")

    def decisions(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Accept a batch when all its rows have known keys and it was never rejected."""
        report = quality.foreign_key_check(rows, {
            "product_id": self.store.read("dim_product"), "customer_id": self.store.read("dim_customer"),
            "store_id": self.store.read("dim_store")})
        now = quality.batch_check(rows, report)
        earlier = read_epochs(rows.sparkSession, self.path("batches"), epoch)
        if earlier is not None:
            rejected = earlier.where(~F.col("accepted")).select("batch_id").distinct()
            now = (now.join(rejected.withColumn("was_rejected", F.lit(True)), "batch_id", "left")
                   .withColumn("accepted", F.col("accepted") & F.col("was_rejected").isNull())
                   .drop("was_rejected"))
        return now

    def waiting(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The last epoch that left rows of incomplete batches behind, and those still undecided."""
        held = read_epochs(self.store.spark, self.path("waiting"), before)
        last = None if held is None else held.agg(F.max("epoch")).first()[0]
        if last is None:
            return None
        rows = held.where(F.col("epoch") == last).drop("epoch")
        decided = read_epochs(self.store.spark, self.path("batches"), before)
        return last, rows if decided is None else rows.join(decided, "batch_id", "left_anti")

    def complete(self, rows: DataFrame) -> DataFrame:
        """``batch_id`` of the batches of which all rows are there."""
        return rows.groupBy("batch_id").count().where(F.col("count") >= self.batch_rows).select("batch_id")

    def sales(self, rows: DataFrame) -> DataFrame:
        """The sales among the rows of the stream."""
        return rows

    def appends(self, rows: DataFrame, epoch: int) -> dict[str, DataFrame]:
        """What else enters the warehouse in the commit of this epoch's sales."""
        return {}

    def __call__(self, batch: DataFrame, number: int) -> None:
        self.begin()
        epoch = 2 * number
        left = self.waiting(epoch)
        rows = materialize(batch if left is None else batch.unionByName(left[1]))
        ready = self.complete(rows)
        decided = read_epochs(self.store.spark, self.path("batches"), epoch)
        if decided is not None:  # rows that come after their batch was decided do not wait
            ready = ready.unionByName(decided.select("batch_id"))
        write_epoch(rows.join(ready, "batch_id", "left_anti"), self.path("waiting"), epoch)
        self._append(rows.join(ready, "batch_id", "left_semi"), epoch)

    def finish(self) -> None:
        """Decide the batches that are still incomplete now that the input has ended."""
        left = self.waiting()
        if left is not None and not left[1].isEmpty():
            self._append(left[1], left[0] + 1)

    def _append(self, batch: DataFrame, epoch: int) -> None:
        """Decide all batches in ``batch`` and append the accepted ones."""
        batch = materialize(batch)
        rows = self.sales(batch)
        decisions = materialize(self.decisions(rows, epoch))
        write_epoch(decisions, self.path("batches"), epoch)
        dates = self.store.read("dim_date")
        extended = warehouse.extend_dim_date(dates, rows.select("order_date"))
        accepted = rows.join(decisions.where("accepted").select("batch_id"), "batch_id", "left_semi")
        first = top_id(rows.sparkSession, self.path("summary"), epoch) + 1
        numbered = number_rows(accepted, ["batch_id", "batch_seq"], first, "sale_id")
        facts = numbered.join(extended.select("order_date", "date_id"), "order_date").select(
            "batch_id", "batch_seq", "sale_id", "order_date", "date_id", "product_id", "customer_id",
            "store_id", "quantity", "revenue", "discount")
        write_epoch(facts, self.path("facts"), epoch)
        written = epoch_rows(self.path("facts"), epoch, facts)
        new_dates = extended.join(dates.select("date_id"), "date_id", "left_anti").select(DIM_DATE_COLUMNS)
        self.store.commit(append={"dim_date": new_dates, "fact_sales": written.select(FACT_SALES_COLUMNS), **self.appends(batch, epoch)},
                          once=f"{self.root}/facts/{epoch}")
        write_epoch(written.agg(F.max("sale_id").alias("top")), self.path("summary"), epoch)
        for view in self.views.values():
            view.update(written, epoch)
        self.publish(epoch)

    def facts(self) -> DataFrame | None:
        done = read_epochs(self.store.spark, self.path("facts"))
        return None if done is None else done.drop("epoch")

    def batch_ranges(self) -> DataFrame:
        """Per batch its rows, whether it was accepted, and the sale ids it got."""
        decided = read_epochs(self.store.spark, self.path("batches"))
        if decided is None:
            decided = self.store.spark.createDataFrame([], "batch_id bigint, rows int, accepted boolean")
        batches = decided.groupBy("batch_id").agg(
            F.sum("rows").cast("int").alias("rows"), F.bool_and("accepted").alias("accepted"))
        ids = self.facts()
        if ids is None:
            return batches.withColumns({c: F.lit(None).cast("bigint") for c in ("first_sale_id", "last_sale_id")})
        ranges = ids.groupBy("batch_id").agg(F.min("sale_id").alias("first_sale_id"), F.max("sale_id").alias("last_sale_id"))
        return batches.join(ranges, "batch_id", "left")


class LiveBatchIngest(LiveSalesIngest):
    """foreachBatch handler committing each live batch's sales and payments together.

    Its stream is that of :func:`with_payments`, in which either side may run
    ahead. What has arrived of a batch waits, also over a restart, until its
    sales and payments are all there or the input has ended.
    """

    def begin(self) -> None:
        super().begin()
        if read_epochs(self.store.spark, self.path("payment_summary"), START + 1) is None:
            first = F.coalesce(F.max("transaction_id"), F.lit(warehouse.FIRST_TRANSACTION_ID - 1))
            write_epoch(self.store.read("fact_transactions").agg(first.alias("top")), self.path("payment_summary"), START)

    def complete(self, rows: DataFrame) -> DataFrame:
        sides = rows.groupBy("batch_id").agg(F.count("sale").alias("sales"), F.count("payment").alias("payments"))
        return sides.where(F.least("sales", "payments") >= self.batch_rows).select("batch_id")

    def sales(self, rows: DataFrame) -> DataFrame:
        return rows.where("sale IS NOT NULL").select("batch_id", "batch_seq", "sale.*")

    def appends(self, rows: DataFrame, epoch: int) -> dict[str, DataFrame]:
        payments = rows.where("payment IS NOT NULL").select("batch_id", "batch_seq", "payment.*")
        write_epoch(payments.groupBy("batch_id").count(), self.path("payment_counts"), epoch)
        decided = read_epochs(rows.sparkSession, self.path("batches"), epoch + 1)
        accepted = payments.limit(0) if decided is None else payments.join(decided.where("accepted").select("batch_id").distinct(), "batch_id", "left_semi")
        first = top_id(rows.sparkSession, self.path("payment_summary"), epoch) + 1
        numbered = number_rows(accepted, ["batch_id", "batch_seq"], first, "transaction_id").select("batch_id", *FACT_TRANSACTIONS_COLUMNS)
        write_epoch(numbered, self.path("payments"), epoch)
        written = epoch_rows(self.path("payments"), epoch, numbered)
        write_epoch(written.agg(F.max("transaction_id").alias("top")), self.path("payment_summary"), epoch)
        return {"fact_transactions": written.select(FACT_TRANSACTIONS_COLUMNS)}

    def report(self) -> DataFrame:
        """Per batch of either stream: its distinct rows, the decision, and the ids that its rows got."""
        spark = self.store.spark
        out = self.batch_ranges().withColumnRenamed("rows", "sales")
        counts, payments = (read_epochs(spark, self.path(name)) for name in ("payment_counts", "payments"))
        ids = "first_transaction_id", "last_transaction_id"
        if counts is None:
            return out.withColumns({"payments": F.lit(0), **{c: F.lit(None).cast("bigint") for c in ids}})
        if payments is None:
            payments = spark.createDataFrame([], "batch_id bigint, transaction_id bigint")
        ranges = payments.groupBy("batch_id").agg(F.min("transaction_id").alias(ids[0]), F.max("transaction_id").alias(ids[1]))
        joined = out.join(counts.groupBy("batch_id").agg(F.sum("count").alias("payments")), "batch_id", "full").join(ranges, "batch_id", "left")
        return joined.select(
            "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("sales", "payments")],
            F.coalesce("accepted", F.lit(False)).alias("accepted"), "first_sale_id", "last_sale_id", *ids)


def with_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Both live streams as one, ``batch_id, batch_seq, sale, payment``, of which one of the last two is null."""
    keys = ["batch_id", "batch_seq"]
    side = lambda df, name: df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))
    return side(sales, "sale").unionByName(side(payments, "payment"), allowMissingColumns=True)


class LivePaymentsIngest:
    """foreachBatch handler appending the live payments of accepted batches to a committed warehouse.

    Works like :class:`LiveSalesIngest`: one commit to ``fact_transactions``
    per micro-batch, then the view ``fraud_over_time``.
    """

    def __init__(self, store: TableStore, root: str, decisions: DataFrame):
        self.store = store
        self.root = root.rstrip("/")
        self.decided = decisions.where("accepted").select("batch_id")
        self.fraud_by_day = KeyedTotals(f"{self.root}/views/fraud_by_day", ["txn_date"],
                                        {"fraud_count": F.count_if(F.col("is_fraud") == 1).cast("bigint")})

    def begin(self) -> None:
        """Read the facts once, for the largest id and the view's first totals."""
        if read_epochs(self.store.spark, f"{self.root}/summary", START + 1) is not None:
            return
        payments = self.store.read("fact_transactions")
        self.fraud_by_day.seed(kpis.fraud_over_time(payments))
        self.publish(START)
        first = F.coalesce(F.max("transaction_id"), F.lit(warehouse.FIRST_TRANSACTION_ID - 1))
        write_epoch(payments.agg(first.alias("top")), f"{self.root}/summary", START)

    def publish(self, epoch: int) -> None:
        current = self.fraud_by_day.current(self.store.spark)
        self.store.commit(replace={"fraud_over_time": current.coalesce(1)}, once=f"{self.root}/views/{epoch}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.begin()
        accepted = materialize(batch.join(self.decided, "batch_id", "left_semi"))
        first = top_id(batch.sparkSession, f"{self.root}/summary", epoch) + 1
        numbered = number_rows(accepted, ["batch_id", "batch_seq"], first, "transaction_id")
        facts = numbered.select("batch_id", "batch_seq", *FACT_TRANSACTIONS_COLUMNS)
        write_epoch(facts, f"{self.root}/facts", epoch)
        written = epoch_rows(f"{self.root}/facts", epoch, facts)
        self.store.commit(append={"fact_transactions": written.select(FACT_TRANSACTIONS_COLUMNS)}, once=f"{self.root}/facts/{epoch}")
        write_epoch(written.agg(F.max("transaction_id").alias("top")), f"{self.root}/summary", epoch)
        self.fraud_by_day.update(written.withColumn("txn_date", F.to_date("transaction_time")), epoch)
        self.publish(epoch)

    def facts(self) -> DataFrame | None:
        done = read_epochs(self.store.spark, f"{self.root}/facts")
        return None if done is None else done.drop("epoch")


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def deduplicated(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop redelivered rows; the seen keys live in the checkpointed state store."""
    return stream.dropDuplicates(keys)
