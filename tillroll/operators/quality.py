"""Data-quality checks that run before any warehouse write.

The warehouse declares types, lengths and keys. These operators report what
would break them, as rows, so a load can quarantine bad lines instead of
failing halfway.

Input convention: ``lines`` is the sales feed with one row per distinct line
(see :func:`distinct_sales_lines`), ``rows`` the payment feed with one row per
distinct row (see :func:`distinct_payment_rows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_date
from tillroll.sources.schemas import KEY_LENGTH, MONEY_LIMIT, NAME_LENGTH, PAYMENT_METHOD_LENGTH
from tillroll.sources.store import materialize

SALES_KEYS = ["customer_id", "product_id", "store_id"]
SALES_NAMES = ["customer_name", "city", "product_name", "category", "brand", "store_name", "region"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` without exact repeats.

    Rows are dealt out by their values first. A plain ``distinct`` would also
    gather the rows of each input file in memory before the shuffle, which
    spills large files to disk although few of their rows repeat.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def distinct_sales_lines(sales_text: DataFrame) -> DataFrame:
    """One row per distinct line of the sales feed, order date parsed.

    Exact repeats count once. (src_file, src_line) identifies a distinct
    line. ``order_text`` keeps the text as delivered; ``order_date`` is the
    date it names, or null.
    """
    return with_order_text(distinct_rows(sales_text))


def with_order_text(sales_text: DataFrame) -> DataFrame:
    """The order date parsed, and as delivered in ``order_text``."""
    return (sales_text.withColumn("order_text", F.col("order_date"))
            .withColumn("order_date", parse_order_date(F.col("order_text"))))


def loadable_line_columns(sales_text: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` of the distinct lines that become facts, plus src_file and src_line.

    Lines are checked where they are read, so only these columns are shuffled;
    see :func:`distinct_line_columns` for why that gives the distinct lines.
    """
    checked = annotate_sales_lines(with_order_text(sales_text), sales_text)
    return distinct_rows(checked.where("loadable").select("src_file", "src_line", *cols))


def distinct_line_columns(sales: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct sales lines restricted to ``cols``, plus src_file and src_line.

    Lines equal in (src_file, src_line) are copies of one delivered line, so
    deduplicating the projection gives exactly the distinct lines, while the
    shuffle carries only the columns a query needs.
    """
    keep = ["src_file", "src_line"] + [c for c in cols if c not in ("src_file", "src_line")]
    return sales.select(keep).distinct()


def _problem(name: str, problem: Column) -> Column:
    return F.when(problem.isNotNull(), F.struct(F.lit(name).alias("column_name"), problem.alias("problem")))


def _key_problem(c: str) -> Column:
    return (F.when(F.col(c).isNull(), F.lit("null"))
            .when(F.length(c) > KEY_LENGTH, F.lit("too_long")))


def sales_problems(lines: DataFrame) -> Column:
    """Array of (column_name, problem) structs for one sales line."""
    checks = [
        _problem("order_date", F.when(F.col("order_text").isNull(), F.lit("null"))
                 .when(F.col("order_date").isNull(), F.lit("bad_date"))),
        *[_problem(c, _key_problem(c)) for c in SALES_KEYS],
        _problem("gender", F.when(F.length("gender") > KEY_LENGTH, F.lit("too_long"))),
        *[_problem(c, F.when(F.length(c) > NAME_LENGTH, F.lit("too_long"))) for c in SALES_NAMES],
        # price * quantity must fit DECIMAL(10,2); the product is exact in decimal(21,2)
        _problem("revenue", F.when(
            F.abs(F.col("price") * F.col("quantity").cast("decimal(10,0)")) >= F.lit(MONEY_LIMIT),
            F.lit("overflow"))),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def conform_sales_types(lines: DataFrame) -> DataFrame:
    """One row per distinct line and violated column: (src_file, src_line, column_name, problem)."""
    return (
        lines.select("src_file", "src_line", F.explode(sales_problems(lines)).alias("p"))
        .select("src_file", "src_line", "p.column_name", "p.problem")
    )


def id_counts(df: DataFrame, id_col: str) -> DataFrame:
    """Ids that are null or on more than one distinct row: (id, n, problem)."""
    return (
        df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(id_col).isNull() | (F.col("n") > 1))
        .select(id_col, "n",
                F.when(F.col(id_col).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"))
    )


def sales_key_check(lines: DataFrame) -> DataFrame:
    """Missing or repeated sale ids: (transaction_id, lines, problem)."""
    return id_counts(lines, "transaction_id").withColumnRenamed("n", "lines")


def repeated_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Ids on rows that differ; exact repeats of one row do not count.

    Only the ids and a fingerprint of each row are shuffled.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return (rows.where(F.col(id_col).isNotNull()).select(id_col, row.alias("row"))
            .groupBy(id_col).agg(F.min("row").alias("lo"), F.max("row").alias("hi"))
            .where("lo < hi").select(id_col))


def _with_id_status(df: DataFrame, id_col: str, feed: DataFrame | None = None) -> DataFrame:
    """Add ``id_problem``: 'null', 'duplicate' or null. ``feed`` may hold the rows of ``df`` several times.

    The list of repeated ids is joined to the rows, so an id on very many rows
    never gathers them in one task. It is written first: its size is then known,
    and a short list is joined without moving the rows.
    """
    repeated = materialize(repeated_ids(df if feed is None else feed, id_col)).select(F.col(id_col).alias("_repeated_id"), F.lit("duplicate").alias("_repeated"))
    problem = F.when(F.col(id_col).isNull(), F.lit("null")).otherwise(F.col("_repeated"))
    return (df.join(repeated, F.col(id_col) == F.col("_repeated_id"), "left")
            .withColumn("id_problem", problem).drop("_repeated_id", "_repeated"))


def _all_problems(lines: DataFrame, problems: Column) -> Column:
    """``problems``, and those of columns that a text source lists as ``unreadable``."""
    if "unreadable" not in lines.columns:
        return problems
    return F.concat(problems, F.transform("unreadable", lambda c: F.struct(c.alias("column_name"), F.lit("unreadable").alias("problem"))))


def annotate_sales_lines(lines: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Distinct lines with ``problems`` (type and length) and ``id_problem``.

    With ``feed``, the rows that ``lines`` come from, repeated ids are looked
    for there, which spares making the lines distinct twice.

    ``valid`` lines have no problems; ``loadable`` lines are valid and have a
    unique, non-null id. Every other check and the star schema read this.
    """
    return (
        _with_id_status(lines.withColumn("problems", _all_problems(lines, sales_problems(lines))), "transaction_id", feed)
        .withColumn("valid", F.size("problems") == 0)
        .withColumn("loadable", F.col("valid") & F.col("id_problem").isNull())
    )


def _reasons(problems: Column, id_col: str) -> Column:
    own = F.transform(problems, lambda p: F.concat(p["column_name"], F.lit(":"), p["problem"]))
    idr = F.when(F.col("id_problem").isNotNull(),
                 F.array(F.concat(F.lit(f"{id_col}:"), F.col("id_problem"))))
    both = F.concat(own, F.coalesce(idr, F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(both))


def sales_quarantine(annotated: DataFrame) -> DataFrame:
    """Distinct lines that do not become facts, with every reason, sorted."""
    return (
        annotated.where(~F.col("loadable"))
        .select("src_file", "src_line", "transaction_id",
                _reasons(F.col("problems"), "transaction_id").alias("reasons"))
    )


# ---------------------------------------------------------------- payments

def distinct_payment_rows(payments: DataFrame) -> DataFrame:
    """One row per distinct payment row (exact repeats count once)."""
    return distinct_rows(payments)


def payment_problems() -> Column:
    checks = [
        _problem("customer_id", F.when(F.length("customer_id") > KEY_LENGTH, F.lit("too_long"))),
        _problem("payment_method", F.when(F.length("payment_method") > PAYMENT_METHOD_LENGTH,
                                          F.lit("too_long"))),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def conform_payments_types(rows: DataFrame) -> DataFrame:
    """One row per distinct payment row and column that breaks its declared length."""
    return (
        rows.select("transaction_id", "transaction_time", "received_at",
                    F.explode(payment_problems()).alias("p"))
        .select("transaction_id", "transaction_time", "received_at", "p.column_name", "p.problem")
    )


def payments_key_check(rows: DataFrame) -> DataFrame:
    """Missing or repeated payment ids: (transaction_id, rows, problem)."""
    return id_counts(rows, "transaction_id").withColumnRenamed("n", "rows")


def annotate_payment_rows(rows: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Distinct payment rows with ``problems``, ``id_problem`` and ``loadable``; ``feed`` as for sales lines."""
    return (
        _with_id_status(rows.withColumn("problems", _all_problems(rows, payment_problems())), "transaction_id", feed)
        .withColumn("loadable", (F.size("problems") == 0) & F.col("id_problem").isNull())
    )


def payments_quarantine(annotated: DataFrame) -> DataFrame:
    """Distinct payment rows that are not loaded, with every reason, sorted."""
    return (
        annotated.where(~F.col("loadable"))
        .select("transaction_id", "customer_id", "transaction_time", "received_at",
                _reasons(F.col("problems"), "transaction_id").alias("reasons"))
    )


# ---------------------------------------------------------------- live feed

def distinct_live_rows(live: DataFrame) -> DataFrame:
    """One row per (batch_id, batch_seq); a redelivered batch counts once."""
    return live.dropDuplicates(["batch_id", "batch_seq"])


def foreign_key_check(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key is unknown to its dimension.

    ``dims`` maps a key column to a DataFrame holding that column as its
    dimension key. Output: (batch_id, batch_seq, column_name, missing_key).

    Live batches are small next to the dimensions, so each dimension is
    first cut down to the keys the rows carry (a semi join that can be built
    from the rows' distinct keys), and only that remainder meets the rows.
    """
    out = None
    for col, dim in dims.items():
        keys = rows.select(F.col(col).alias("missing_key"))
        known = dim.select(F.col(col).alias("missing_key")).join(keys.distinct(), "missing_key", "left_semi")
        missing = (rows.select("batch_id", "batch_seq", F.col(col).alias("missing_key"))
                   .join(known, "missing_key", "left_anti")
                   .select("batch_id", "batch_seq", F.lit(col).alias("column_name"), "missing_key"))
        out = missing if out is None else out.unionByName(missing)
    return out


def batch_check(rows: DataFrame, fk_report: DataFrame) -> DataFrame:
    """Per batch: rows, rows with an unknown key, and whether it may be committed."""
    bad = fk_report.select("batch_id", "batch_seq").distinct().withColumn("bad", F.lit(1))
    return (
        rows.select("batch_id", "batch_seq")
        .join(bad, ["batch_id", "batch_seq"], "left")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("int").alias("rows"),
             F.count("bad").cast("int").alias("bad_rows"))
        .withColumn("accepted", F.col("bad_rows") == 0)
    )
