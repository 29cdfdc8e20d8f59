"""Readers of the raw landing feeds.

Every reader binds columns by name and casts them to the declared types, so
files whose columns come in another order load to the same rows, and a file
that lacks a declared column fails the read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import parse_order_date
from tillroll.sources import schemas
from tillroll.sources.store import materialize


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def files_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file below ``paths`` is added, removed or written anew.

    Spark lists the files with their sizes and times; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{seen[0]}-{(seen[1] or 0) % (1 << 64):016x}"


def bind_by_name(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to their types.

    A missing column raises ``ValueError``. With ``lenient`` a value that does
    not convert becomes null (for text sources); otherwise the cast is strict.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType) if lenient else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Parquet table ``name`` of ``data_dir``, bound by name to ``schema``."""
    return bind_by_name(spark.read.parquet(table_path(data_dir, name)), schema)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV read as text, then bound by name and converted.

    The declared schema is never handed to the CSV reader, which would bind
    it by position. Values that do not convert become null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return bind_by_name(raw, schema, lenient=True)


# Field texts that mean "no value" in a CSV file, besides an empty field.
CSV_NULLS = [
    "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
CSV_FIELDS = 64  # the most columns a CSV file may have


def _most_fields(spark: SparkSession, place: str) -> int:
    """At least as many fields as the widest header below ``place`` has, up to one more than allowed.

    The commas in a file's first line bound them, unless the line ends inside
    quotes: then the header goes on.
    """
    order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(place).select(
        F.col("_metadata.file_path").alias("file"), order.alias("order"), "value").where("value != ''")
    first = lines.groupBy("file").agg(F.min_by("value", "order").alias("line"))
    count = lambda mark: F.length("line") - F.length(F.replace("line", F.lit(mark), F.lit("")))
    fields = F.when(count('"') % 2 == 0, count(",") + 1).otherwise(CSV_FIELDS + 1)
    return min(first.agg(F.max(fields)).first()[0] or 1, CSV_FIELDS + 1)


def csv_lines(spark: SparkSession, folder: str, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Every data line of the CSV files at ``path`` below ``folder``, and the list of files.

    The lines have ``src_file`` (path below ``folder``), ``src_line`` (ascending
    in the file, with gaps), the columns of ``schema`` bound by each file's own
    header, and ``unreadable``: the names of columns whose text does not convert
    to the declared type and is therefore null. ``order_date`` also stays as
    ``order_text``. Fields may be quoted and hold line breaks, so a file is read
    by one task. A missing path, a file without a header and a header without a
    declared column raise an error.
    """
    place = f"{folder.rstrip('/')}/{path}"
    # reading more fields than there are takes most of the time
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(_most_fields(spark, place))])
    raw = (spark.read.schema(fields).option("multiLine", True).option("escape", '"').option("recursiveFileLookup", True)
           .option("maxCharsPerColumn", -1)
           .option("lineSep", "\n").csv(place))  # else Spark also changes line breaks inside fields
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder.rstrip("/")) + "/"
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # Written once: the numbers of lines follow from how the files were dealt to tasks.
    lines = materialize(raw.select(F.substring_index(name, root, -1).alias("src_file"), F.monotonically_increasing_id().alias("src_line"),
                                   F.array(*fields.names).alias("fields")))
    headers = materialize(lines.groupBy("src_file").agg(F.min("src_line").alias("first"), F.min_by("fields", "src_line").alias("header"))
                          .withColumn("last", F.array_max(F.transform("header", lambda c, i: F.when(c.isNotNull(), i))))
                          .withColumn("header", F.transform("header", lambda c: F.regexp_replace(c, r"^[\ufeff ]+|[ \r]+$", ""))))
    lacking = F.array_except(F.array(*map(F.lit, schema.names)), "header")
    wrong = headers.where((F.size(lacking) > 0) | F.get("header", F.lit(CSV_FIELDS)).isNotNull()).select("src_file", lacking.alias("lacking")).first()
    if wrong is not None:
        raise ValueError(f"{wrong.src_file} lacks declared columns or has over {CSV_FIELDS}: {', '.join(wrong.lacking)}")
    if headers.count() < len(raw.inputFiles()):
        raise ValueError(f"a file in {place} is empty")

    def text(column: str) -> Column:
        place = F.array_position("header", column).cast("int") - 1
        value = F.get("fields", place)
        value = F.when(place == F.col("last"), F.regexp_replace(value, r"\r\z", "")).otherwise(value)  # of a line that ends with CR LF
        return F.when(~value.isin("", *CSV_NULLS), value)

    read = lines.join(headers, "src_file").where("src_line > first").select("src_file", "src_line", *[text(c).alias(c) for c in schema.names])
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    failed = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in schema.fields]
    kept = [F.col("order_date").alias("order_text")] if "order_date" in schema.names else []
    return read.select("src_file", "src_line", *typed, *kept, F.array_compact(F.array(*failed)).alias("unreadable")), headers.select("src_file")


def with_order_date(df: DataFrame) -> DataFrame:
    """Replace the text ``order_date`` with the date it names, or null."""
    return df.withColumn("order_date", parse_order_date(F.col("order_date")))


def read_sales_feed(raw: DataFrame) -> DataFrame:
    """The raw sales feed in declared types, with order_date as a date.

    All rows are kept, repeats included, and every other column is returned
    unchanged.
    """
    return with_order_date(bind_by_name(raw, schemas.SALES_FEED))


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales_feed(spark.read.parquet(table_path(data_dir, "sales_feed")))


def sales_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales feed in declared types, order_date still as text."""
    return read_table(spark, data_dir, "sales_feed", schemas.SALES_FEED)


def payments_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments_feed", schemas.PAYMENTS_FEED)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog", schemas.PRODUCT_CATALOG)


def live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_sales", schemas.LIVE_SALES)


def live_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_payments", schemas.LIVE_PAYMENTS)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests", schemas.SCORE_REQUESTS)
