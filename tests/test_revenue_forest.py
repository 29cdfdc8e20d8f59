"""The revenue forest's bootstrap samples and the trees grown on them."""

from __future__ import annotations

import pytest

from tillroll.operators import models


def _sales(spark, n=4000):
    return spark.range(n).selectExpr("id AS sale_id", "CAST(1 + id % 5 AS int) AS quantity", "CAST(id % 7 / 100 AS decimal(10,2)) AS discount",
                                     "CAST((1 + id % 5) * 10 + id % 13 AS double) AS label")


def test_forest_does_not_depend_on_how_rows_are_partitioned(spark):
    rows = _sales(spark)
    found = [{(r.sale_id, r.predicted_revenue) for r in models.predict_revenue(models.fit_revenue_model(df, trees=3), rows).collect()}
             for df in (rows.coalesce(1), rows.repartition(5))]
    assert found[0] == found[1]


def test_features_with_many_values_are_grown_on_a_bounded_number_of_levels(spark):
    rows = spark.range(3000).selectExpr("id AS sale_id", "CAST(id AS int) AS quantity", "CAST(id % 200 / 100 AS decimal(10,2)) AS discount",
                                        "CAST(id AS double) AS label")
    model = models.fit_revenue_model(rows, trees=2)
    assert model.getNumTrees == 2
    assert models.regression_metrics(models.predict_revenue(model, rows), "label", "predicted_revenue").first().mae < 30
    assert len(models._levels(rows, "quantity")) <= models.FOREST_BINS


def test_no_rows_to_fit_on_fail_clearly(spark):
    with pytest.raises(ValueError, match="no rows"):
        models.fit_revenue_model(_sales(spark, 0), trees=1)


def test_forest_scores_each_pair_of_features_once(spark):
    rows, seen = _sales(spark), []
    model = models.fit_revenue_model(rows, trees=2)

    class Watched:
        def transform(self, df):
            seen.append(df.count())
            return model.transform(df)

    found = models.predict_revenue(Watched(), rows)
    assert seen == [5 * 7]
    assert found.columns == [*rows.columns, "predicted_revenue"]
    each = model.transform(models.revenue_features(rows)).selectExpr("sale_id", "round(prediction, 6)")
    assert {tuple(r) for r in found.select("sale_id", "predicted_revenue").collect()} == {tuple(r) for r in each.collect()}
