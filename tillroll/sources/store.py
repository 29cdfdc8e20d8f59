"""A folder of versioned Parquet tables with an append-only commit log.

Each run writes its tables under a new folder. Nothing is visible until one
append to the ``_log`` table names them; that append is the commit. A failed
run therefore leaves the previous tables in place, and several tables are
replaced together. Readers take, per table, the latest replacing entry plus
the appends committed after it; the time of the commit decides, not the
time at which a run began.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import new_run_id

# Tables of one commit written at the same time.
PARALLEL_WRITES = 4

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("once", T.StringType()),
])


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def tables(self) -> dict[str, list[str]]:
        """Current file folders of every committed table."""
        entries = sorted(self._log(), key=lambda r: (r.committed_at, r.run_id))
        current: dict[str, list[str]] = {}
        for e in entries:
            if e.mode == "replace":
                current[e.table_name] = [e.path]
            else:
                current.setdefault(e.table_name, []).append(e.path)
        return current

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def committed(self, once: str) -> bool:
        """Whether the work named ``once`` has been committed."""
        return any(e.once == once for e in self._log())

    def read(self, name: str) -> DataFrame:
        paths = self.tables().get(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has not been committed under {self.root}")
        return self.spark.read.parquet(*paths)

    def fork(self, root: str) -> "TableStore":
        """A new store at ``root`` whose current tables are this store's.

        Only the log is copied; later commits to the fork leave this store
        unchanged, so a job can append to a private branch of a shared warehouse.
        """
        entries = self._log()
        fork = TableStore(self.spark, root)
        if entries:
            self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(fork.log_path)
        return fork

    def commit(self, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None,
               run_id: str | None = None, once: str | None = None) -> dict[str, int]:
        """Write all tables, then make them visible with one log append.

        Returns the number of rows written per table. ``once`` names the work,
        for example a micro-batch of a stream; if a commit of that name is
        already there, this one writes nothing, so work that is repeated after
        a failure counts once.
        """
        if once is not None and self.committed(once):
            return {}
        run_id = run_id or new_run_id()
        work = [(mode, name, df) for mode, tables in (("replace", replace or {}), ("append", append or {}))
                for name, df in tables.items()]

        def write(item):
            mode, name, df = item
            path = f"{self.root}/{name}/{run_id}"
            df.write.mode("overwrite").parquet(path)
            return mode, name, path, self.spark.read.parquet(path).count()

        # Tables of one commit are independent jobs; Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=max(1, min(len(work), PARALLEL_WRITES))) as pool:
            written = list(pool.map(write, work))
        rows = []
        counts: dict[str, int] = {}
        committed_at = datetime.now(timezone.utc).replace(tzinfo=None)
        for mode, name, path, n in written:
            counts[name] = n
            rows.append((run_id, name, mode, path, n, committed_at, once))
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(self.log_path)
        return counts


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared workspace and read it back.

    Later stages read the columnar files instead of recomputing the plan,
    and lineage is cut, so a lost executor costs only a re-read.
    """
    from tillroll.session import new_run_id, workspace
    path = f"{workspace(df.sparkSession)}/scratch/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table.

    Reading the written files back cuts the lineage, so later stages do not
    recompute the plan after a lost executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Write one JSON document per line from the text column ``text_col``."""
    df.select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)
