"""Tests for the recovery model's training data and regression fit."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from dunlake.models import regression
from dunlake.models.recovery import build_open_debt_snapshots
from dunlake.sources.portfolio import open_portfolio
from tests.support import assert_rows_equal, final_plan, write_extracts


def test_open_debt_snapshots_do_not_shuffle_by_snapshot(spark, tmp_path, spread_out):
    late_date, early_date = snapshot_dates = [date(2025, 3, 31), date(2024, 12, 31)]
    deuda = [(debt_id, 1, 1, 10.0, "2024-06-01", None) for debt_id in (1, 2, 3)]
    pagos = [
        (1, 1, 1, 4.0, "2025-03-31"),
        (2, 2, 1, 10.0, "2025-01-01"),
        (3, 1, 1, 1.0, None),
    ]
    tables = open_portfolio(spark, write_extracts(tmp_path, deuda=deuda, pagos=pagos))

    snapshots_df = build_open_debt_snapshots(snapshot_dates, tables.deuda, tables.pagos)

    assert not re.search("Exchange .*snapshot", final_plan(snapshots_df))
    assert_rows_equal(
        snapshots_df.select("debt_id", "snapshot", "balance_cents", "actual_share"),
        [
            (1, early_date, 1000, 0.4),
            (1, late_date, 600, 0.0),
            (2, early_date, 1000, 1.0),
            *[(3, day, 1000, 0.0) for day in snapshot_dates],
        ],
    )


@pytest.mark.parametrize(("family", "scale"), [("binomial", 1), ("poisson", 20)])
def test_blockwise_fit_matches_mllib(spark, family, scale):
    id_col = F.col("id")
    features = {"x": id_col / 100, "even": (id_col % 2).cast("double")}
    label = id_col * (id_col % 4) / 900 * scale
    weight = 1 / (1 + id_col % 3)
    training_df = spark.range(300, numPartitions=2)
    vectors_df = training_df.select(
        label, weight, array_to_vector(F.array(*features.values()))
    )
    reg_param = 5.0 / training_df.agg(F.sum(weight)).first()[0]
    mllib_estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param, tol=0.02
    )
    expected = mllib_estimator.fit(vectors_df.toDF("label", "weight", "features"))

    model = regression.fit(training_df, features, label, family, weight)

    coefficients = [model.intercept, *model.weights.values()]
    assert coefficients == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-10
    )


def test_fit_rejects_null_features(spark):
    with pytest.raises(ValueError, match="non-null"):
        regression.fit(
            spark.range(2, numPartitions=1),
            {"x": F.nullif("id", F.lit(1))},
            F.col("id"),
        )
