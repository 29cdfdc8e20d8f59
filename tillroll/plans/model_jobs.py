"""Fitting, saving and loading the three models of one data folder.

Models belong to one load of the warehouse: they are fitted once for it and
saved under its id, so a reload leads to new models. ``load_*`` fails when a
model has not been saved; the methods named after a model fit it first if this
load has none yet. Each save goes to a folder of its own and counts once it is
complete, so a failed one leaves the model before it in use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import isolation, kpis
from tillroll.operators.models import Segmenter, fit_revenue_model, revenue_training_rows
from tillroll.plans.warehouse_jobs import ensure_warehouse
from tillroll.session import dataset_folder, new_run_id
from tillroll.sources.store import TableStore

SALES_MODEL = "sales_model"
KMEANS_MODEL = "kmeans_model"
LOOKUP_MODEL = "segment_lookup_model"
FRAUD_MODEL = "fraud_model"
FRAUD_CLASSIFIER = "fraud_classifier"


class ModelStore:
    """Saved models of the feeds in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, warehouse: TableStore | None = None):
        """Models of the loaded feeds, or of another ``warehouse``, which then needs a ``root`` for them."""
        self.spark = spark
        self.warehouse = warehouse or ensure_warehouse(spark, data_dir)
        if root is None:
            loaded = self.warehouse.tables()["fact_sales"][0].rsplit("/", 1)[-1]
            root = f"{dataset_folder(spark, data_dir, 'models')}/{loaded}"
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _latest(self, name: str) -> str | None:
        """Folder of the last complete save, or None."""
        try:
            saves = self.spark.read.schema("folder string").parquet(f"{self.path(name)}/_saves")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return f"{self.path(name)}/{saves.agg(F.max('folder')).first()[0]}"

    def _save(self, name: str, write: Callable[[str], None]) -> None:
        folder = new_run_id()
        write(f"{self.path(name)}/{folder}")
        self.spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(
            f"{self.path(name)}/_saves")

    def require(self, name: str) -> str:
        """Folder of the saved model; fails if there is none."""
        folder = self._latest(name)
        if folder is None:
            raise FileNotFoundError(f"model {name!r} has not been saved under {self.root}")
        return folder

    # revenue forest
    def save_sales_model(self, model: RandomForestRegressionModel) -> None:
        self._save(SALES_MODEL, model.save)

    def load_sales_model(self) -> RandomForestRegressionModel:
        return RandomForestRegressionModel.load(self.require(SALES_MODEL))

    def sales_model(self) -> RandomForestRegressionModel:
        """The saved revenue forest, fitted and saved first if needed."""
        if self._latest(SALES_MODEL) is None:
            self.save_sales_model(fit_revenue_model(revenue_training_rows(self.warehouse.read("fact_sales"))))
        return self.load_sales_model()

    # segments
    def save_segmenter(self, name: str, seg: Segmenter) -> None:
        self._save(name, lambda folder: seg.save(self.spark, folder))

    def load_segmenter(self, name: str) -> Segmenter:
        return Segmenter.load(self.spark, self.require(name))

    def segmenter(self, name: str) -> Segmenter:
        if self._latest(name) is None:
            self.save_segmenter(name, Segmenter.fit(self.segment_points(name), "x", "y"))
        return self.load_segmenter(name)

    def segment_points(self, name: str) -> DataFrame:
        """Training points (customer_id, x, y) of a segmentation model."""
        facts = self.warehouse.read("fact_sales")
        if name == KMEANS_MODEL:
            f = kpis.customer_revenue_quantity(facts)
            return f.select("customer_id", F.col("total_revenue").cast("double").alias("x"),
                            F.col("total_quantity").alias("y"))
        f = kpis.customer_spend_frequency(facts).where(F.col("total_spent").isNotNull())
        return f.select("customer_id", F.col("total_spent").cast("double").alias("x"),
                        F.col("frequency").alias("y"))

    # labelled frauds
    def save_fraud_classifier(self, model: RandomForestClassificationModel) -> None:
        self._save(FRAUD_CLASSIFIER, model.save)

    def load_fraud_classifier(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.require(FRAUD_CLASSIFIER))

    # fraud forest
    def payment_values(self) -> DataFrame:
        """(transaction_id, x): payment facts with an amount."""
        return self.warehouse.read("fact_transactions").where(F.col("amount").isNotNull()).select(
            "transaction_id", F.col("amount").cast("double").alias("x"))

    def save_fraud_model(self, model: isolation.IsolationForestModel) -> None:
        self._save(FRAUD_MODEL, lambda folder: model.save(self.spark, folder))

    def load_fraud_model(self) -> isolation.IsolationForestModel:
        return isolation.IsolationForestModel.load(self.spark, self.require(FRAUD_MODEL))

    def fraud_model(self) -> isolation.IsolationForestModel:
        if self._latest(FRAUD_MODEL) is None:
            self.save_fraud_model(isolation.fit(self.payment_values(), "transaction_id"))
        return self.load_fraud_model()


def fraud_training_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(transaction_id, x) of the loaded payment facts with an amount."""
    return ModelStore(spark, data_dir).payment_values()
