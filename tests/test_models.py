"""Evaluate models on holdout data and check for data leakage."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dunlake.crosscheck import load_statement, with_shared_views
from dunlake.models import regression
from dunlake.models.anomalies import payment_anomaly_scores, score_payments
from dunlake.models.channels import RESPONSE_DAYS, next_best_channel, score_channels
from dunlake.models.forecast import daily_collections_forecast
from dunlake.models.history import customer_features, customer_history, snapshot_days
from dunlake.models.promises import promise_kept_scores
from dunlake.models.propensity import payment_propensity_scores
from dunlake.models.recovery import expected_recovery_amounts
from dunlake.models.segments import FEATURES, assign_segments, customer_segments
from dunlake.periods import TRAINING_CUTOFF
from dunlake.reports.contacts.impact import with_payment_delay
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.tables import DEUDA, GESTIONES, PAGOS, PROMESAS
from tests.support import (
    ALL_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    open_duckdb,
    write_extracts,
)

# Maps each model to its prediction columns and a reference SQL query for all its other columns.
GROUND_TRUTH = {
    payment_propensity_scores: (
        ["score"],
        """SELECT customer_id, customer_id IN (
               SELECT customer_id FROM payment_rows WHERE exact > 0 AND fecha_pago BETWEEN '2025-10-01' AND '2025-12-31'
           ) AS paid FROM customer_totals""",
    ),
    promise_kept_scores: (
        ["score"],
        f"""SELECT * EXCLUDE (paid_in_window, outcome), outcome = 'kept' AS kept
            FROM ({load_statement("reports/payments/promise_fulfilment")})
            WHERE outcome <> 'invalid' AND fecha_promesa BETWEEN '2025-10-01' AND '2025-12-17'""",
    ),
    expected_recovery_amounts: (
        ["predicted_share", "expected_amount"],
        """SELECT debt_id, (owed - coalesce(sum(exact) FILTER (fecha_pago <= '2025-09-30'), 0))::DOUBLE AS saldo,
                  least(greatest(sum(exact) FILTER (fecha_pago BETWEEN '2025-10-01' AND '2025-12-31') / saldo, 0), 1)
                      AS actual_share
           FROM debts LEFT JOIN payment_rows USING (debt_id) GROUP BY debt_id, owed HAVING saldo > 0""",
    ),
    customer_segments: (
        ["segment"],
        """SELECT customer_id, ln(1 + owed) AS log_deuda, least(greatest(paid::DOUBLE / owed, 0), 1) AS recovery,
                  ln(1 + contacts) AS log_gestiones
           FROM customer_totals WHERE owed > 0""",
    ),
    daily_collections_forecast: (
        ["forecast_pagos", "forecast_amount"],
        """SELECT fecha, count(exact) AS actual_pagos, coalesce(sum(exact), 0)::DOUBLE AS actual_amount
           FROM (SELECT DATE '2025-12-04' + n::INT AS fecha FROM range(28) days(n))
           LEFT JOIN payment_rows ON fecha_pago = fecha AND exact > 0 GROUP BY fecha""",
    ),
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def write_portfolio_as_of(
    source: str, output_dir, as_of: date, promise_day: date | None = None
) -> str:
    """Write a portfolio snapshot with null debt statuses, excluding events that are undated or later than `as_of`."""
    cutoffs = {
        PAGOS.name: as_of,
        GESTIONES.name: as_of,
        PROMESAS.name: promise_day or as_of,
    }
    connection = open_duckdb(source)
    for table in ALL_TABLES:
        query = f"SELECT * {'REPLACE (NULL::VARCHAR AS estado)' if table is DEUDA else ''} FROM {table.name}"
        if cutoff := cutoffs.get(table.name):
            query += f" WHERE {table.date} IN (SELECT raw_text FROM date_readings WHERE parsed <= '{cutoff}')"
        connection.execute(
            f"COPY ({with_shared_views(query)}) TO '{output_dir}/{table.name}.parquet'"
        )
    return str(output_dir)


@pytest.mark.parametrize("source", ["portfolio", "awkward", "empty"])
@pytest.mark.parametrize("model", GROUND_TRUTH, ids=lambda model: model.__name__)
def test_output_matches_ground_truth_and_predictions_are_finite(
    spark, request, model, source
):
    folder, (prediction_cols, reference_sql) = (
        request.getfixturevalue(source),
        GROUND_TRUTH[model],
    )
    result = model(spark, folder)
    assert_matches_sql(
        result.drop(*prediction_cols),
        open_duckdb(folder),
        with_shared_views(reference_sql),
    )
    assert all(
        0 <= value < math.inf
        for row in result.select(*prediction_cols).collect()
        for value in row
    )


@pytest.mark.parametrize(
    ("model", "columns", "last_day"),
    [
        (payment_propensity_scores, ["customer_id", "score"], TRAINING_CUTOFF),
        (expected_recovery_amounts, ["debt_id", "predicted_share"], TRAINING_CUTOFF),
        (
            daily_collections_forecast,
            ["fecha", "forecast_pagos", "forecast_amount"],
            date(2025, 12, 3),
        ),
        (
            lambda spark, source: next_best_channel(spark, source, TRAINING_CUTOFF),
            ["*"],
            TRAINING_CUTOFF,
        ),
    ],
    ids=["propensity", "recovery", "forecast", "channel"],
)
def test_future_events_and_statuses_do_not_leak_into_predictions(
    spark, portfolio, tmp_path, model, columns, last_day
):
    snapshot = write_portfolio_as_of(portfolio, tmp_path, last_day)
    assert_rows_equal(
        model(spark, snapshot).select(*columns),
        model(spark, portfolio).select(*columns),
    )


def test_promise_score_uses_only_events_before_promise_date(spark, portfolio, tmp_path):
    day = date(2025, 11, 10)
    snapshot = write_portfolio_as_of(
        portfolio, tmp_path, day - timedelta(days=1), promise_day=day
    )
    as_of, full = (
        promise_kept_scores(spark, s).filter(F.col("fecha_promesa") == day)
        for s in (snapshot, portfolio)
    )
    assert full.count() > 0
    assert_rows_equal(as_of.drop("kept"), full.drop("kept"))


def test_training_uses_only_promises_closed_by_cutoff(
    spark, large_portfolio, monkeypatch
):
    max_training_dates = []

    def fake_fit(train_df, *_):
        max_training_dates.append(train_df.agg(F.max("fecha_promesa")).first()[0])
        return regression.LinearModel("binomial", 0.0, {})

    monkeypatch.setattr(regression, "fit", fake_fit)
    promise_kept_scores(spark, large_portfolio)
    assert max_training_dates == [date(2025, 9, 16)]


@pytest.mark.parametrize(
    "job", [payment_propensity_scores, promise_kept_scores, expected_recovery_amounts]
)
def test_saved_model_reproduces_scores_without_retraining(
    spark, portfolio, tmp_path, monkeypatch, job
):
    expected = job(spark, portfolio, model_path=f"{tmp_path}/model")
    monkeypatch.setattr(regression, "fit", lambda *_: pytest.fail("trained again"))
    assert_rows_equal(job(spark, portfolio, model_path=f"{tmp_path}/model"), expected)


def test_propensity_auc_and_calibration_on_holdout_quarter(spark, portfolio):
    scores = to_pandas(payment_propensity_scores(spark, portfolio))
    assert area_under_roc(scores.score, scores.paid) > 0.9
    assert abs(scores.score.mean() - scores.paid.mean()) < 0.04


def test_promise_auc_and_calibration_on_holdout_quarter(spark, portfolio):
    scores = to_pandas(promise_kept_scores(spark, portfolio))
    assert area_under_roc(scores.score, scores.kept) > 0.7
    assert abs(scores.score.mean() - scores.kept.mean()) < 0.06


def test_recovery_error_on_holdout_quarter(spark, portfolio):
    debts = to_pandas(expected_recovery_amounts(spark, portfolio))
    assert (
        (debts.predicted_share - debts.actual_share) ** 2
    ).mean() < 0.6 * debts.actual_share.var()
    assert np.allclose(debts.expected_amount, debts.saldo * debts.predicted_share)


def test_forecast_error_on_holdout_weeks(spark, large_portfolio):
    forecast = to_pandas(daily_collections_forecast(spark, large_portfolio))
    assert (
        forecast.forecast_pagos - forecast.actual_pagos
    ).abs().sum() < 0.12 * forecast.actual_pagos.sum()
    assert (
        forecast.forecast_amount - forecast.actual_amount
    ).abs().sum() < 0.25 * forecast.actual_amount.sum()


def test_forecast_is_robust_to_outlier_day(spark, tmp_path):
    normal_payments = [
        (n, None, 1, 50.0, str(date(2025, 12, 3) - timedelta(days=n // 10)))
        for n in range(2000)
    ]
    source = write_extracts(
        tmp_path, pagos=normal_payments + [(1, None, 1, 1e9, "2025-11-20")] * 1000
    )
    forecast = to_pandas(daily_collections_forecast(spark, source))
    assert np.allclose(forecast.forecast_pagos, 10, rtol=0.1)
    assert np.allclose(forecast.forecast_amount, 500, rtol=0.1)


def test_forecast_uses_payments_older_than_a_year_but_ignores_placeholder_dates(
    spark, tmp_path
):
    def forecast_total(name, *extra_days):
        days = [
            date(2025, 12, 3) - timedelta(days=n)
            for n in range(500)
            for _ in range(1 + n % 3)
        ]
        source = write_extracts(
            tmp_path / name,
            pagos=[(1, None, 1, 50.0, str(day)) for day in (*days, *extra_days)],
        )
        return to_pandas(daily_collections_forecast(spark, source)).forecast_pagos.sum()

    baseline = forecast_total("plain")
    assert forecast_total("older", date(2024, 10, 1)) > baseline + 0.01
    assert forecast_total("placeholder", date(1900, 1, 1)) == pytest.approx(baseline)


def test_history_includes_all_quarters_and_past_contacts(spark, tmp_path):
    assert len(snapshot_days(TRAINING_CUTOFF)) == 1 + 7
    tables = open_portfolio(
        spark,
        write_extracts(
            tmp_path, gestiones_cobranza=[(1, 1, None, None, "2024-01-05")] * 80
        ),
    )
    history = customer_history(
        [TRAINING_CUTOFF], tables.deuda, tables.pagos, tables.gestiones
    )
    assert_rows_equal(
        history.select(customer_features()["log_contacts_ever"]), [(math.log(81),)]
    )


def test_trains_on_two_examples_and_does_not_save_constant_model(
    spark, tmp_path, caplog
):
    def load_or_train(label):
        train = partial(regression.fit, spark.range(2), {"x": F.col("id")}, label)
        return regression.load_or_train_model(spark, f"{tmp_path}/model", train)

    assert load_or_train(F.lit(True)).weights == {}
    assert "do not vary" in caplog.text
    assert load_or_train(F.col("id")).weights["x"] > 0


def test_segments_form_compact_clusters(spark, portfolio):
    debtors = to_pandas(customer_segments(spark, portfolio))
    points = debtors[list(FEATURES)] / debtors[list(FEATURES)].std(ddof=0)
    centroids = points.groupby(debtors.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == debtors.segment).mean() > 0.98
    assert squared_distances[
        np.arange(len(points)), debtors.segment
    ].mean() < 0.35 * len(FEATURES)


@pytest.mark.parametrize("values", [[0.1], [0.1, 9.0]])
def test_segmentation_handles_constant_features_and_fewer_points_than_segments(
    spark, values
):
    df = from_records(
        spark, [(value, 0.1) for value in values * 3], "x double, constant double"
    )
    expected = [(value, 0.1, segment) for segment, value in enumerate(values)] * 3
    assert_rows_equal(assign_segments(df, ["x", "constant"], 5), expected)


def test_regression_recovers_known_weights_and_skips_constant_features(spark):
    x = F.col("id") / 1000 - 2
    features = {"x": x, "constant": F.lit(1), "even": F.col("id") % 2 == 0}
    true_model = regression.LinearModel("binomial", 0.5, {"x": 1.5, "even": -1.0})

    model = regression.fit(
        spark.range(4000), features, true_model.predict(features), ridge=0.01
    )

    assert model.weights == pytest.approx(true_model.weights, abs=0.01)
    assert model.intercept == pytest.approx(true_model.intercept, abs=0.01)


def test_regression_with_constant_labels_predicts_smoothed_mean(spark):
    model = regression.fit(spark.range(9), {"x": F.col("id")}, F.lit(True))
    assert spark.range(1).select(model.predict({})).first()[0] == pytest.approx(0.95)


def test_recommends_channel_with_best_response_rate_per_debtor(spark, tmp_path):
    rng = random.Random(11)
    channels = ["SMS", "CARTA", "VISITA"]
    deuda = [(customer, customer, 1, 1e6, "2024-01-01", None) for customer in range(90)]
    gestiones, pagos = [], []
    for customer in range(100):
        for step in range(60):
            day = str(date(2024, 2, 1) + timedelta(days=11 * step))
            channel = rng.choice(channels)
            gestiones.append((len(gestiones), customer, None, channel, day))
            if rng.random() < (0.7 if channel == channels[customer % 3] else 0.1):
                pagos.append((len(pagos), customer, customer, 10.0, day))
    gestiones.append((0, 0, None, "\tSms", "2025-01-01"))
    # Add a debtor who responds only to a rare channel (0.5% of contacts) that has two spellings.
    deuda.append((100, 100, 1, 1e6, "2024-01-01", None))
    for step in range(60):
        day = str(date(2024, 2, 1) + timedelta(days=11 * step))
        gestiones.append(
            (
                len(gestiones),
                100,
                None,
                ["Telégrafo", "SMS", "TELEGRAFO", None][step % 4],
                day,
            )
        )
        if step % 2 == 0:
            pagos.append((len(pagos), 100, 100, 10.0, day))

    result = next_best_channel(
        spark,
        write_extracts(
            tmp_path, deuda=deuda, pagos=pagos, gestiones_cobranza=gestiones
        ),
    )

    best = {row.customer_id: row for row in result.collect()}
    assert {n: row.canal for n, row in best.items()} == {
        n: channels[n % 3] for n in range(90)
    } | {100: "TELEGRAFO"}
    assert best[100].past_contacts == 30
    assert all(row.score > row.fallback_score for row in best.values())
    assert {row.fallback_canal for row in best.values()} <= {*channels, "TELEGRAFO"}


def test_channel_auc_and_calibration_on_holdout_quarter(spark, large_portfolio):
    tables = open_portfolio(spark, large_portfolio)
    holdout_df = tables.gestiones.filter(
        F.col("fecha_gestion").between(date(2025, 10, 1), date(2025, 12, 24))
    )
    outcomes_df = with_payment_delay(holdout_df, tables.pagos, RESPONSE_DAYS)
    contacts = to_pandas(
        outcomes_df.join(
            score_channels(tables, TRAINING_CUTOFF), ["customer_id", "canal"]
        )
    )
    inliers = contacts[contacts.groupby("customer_id").canal.transform("size") < 100]

    assert area_under_roc(inliers.score, inliers.delay_days.notna()) > 0.6
    assert abs(inliers.score.mean() - inliers.delay_days.notna().mean()) < 0.04


def test_injected_anomalies_are_flagged_with_reason(spark):
    rng, due = random.Random(12), date(2025, 1, 1)
    deuda = [(customer, customer, 1, 1000.0, due, None) for customer in range(100)]
    normal = [
        (
            n,
            n % 100,
            n % 100,
            rng.uniform(90, 110),
            due + timedelta(days=rng.randrange(60)),
        )
        for n in range(2000)
    ]
    anomalies = {
        "amount": (-1, None, 500, 90_000.0, due),
        "timing": (-2, 2, 2, 100.0, date(2099, 12, 31)),
        "reversal": (-3, 3, 3, -100.0, due),
        "foreign_debt": (-4, 4, 5, 100.0, due),
        "undated": (-5, 5, 5, 100.0, None),
        "no_amount": (-6, 6, 6, math.nan, due),
    }
    scored_df = score_payments(
        from_records(
            spark, [*normal, *anomalies.values()], PAGOS.silver_schema.toDDL()
        ),
        from_records(spark, deuda, DEUDA.silver_schema.toDDL()),
    )
    flagged_df = scored_df.filter("flagged").select("main_reason", "payment_id")
    assert_rows_equal(
        flagged_df, [(reason, row[0]) for reason, row in anomalies.items()]
    )


@pytest.mark.parametrize("source", ["portfolio", "awkward", "empty"])
def test_every_payment_and_debtor_has_valid_score(spark, request, source):
    folder = request.getfixturevalue(source)
    scored_df = payment_anomaly_scores(spark, folder)
    assert_rows_equal(
        scored_df.select(*PAGOS.columns), open_portfolio(spark, folder).pagos
    )
    payments = to_pandas(scored_df)
    assert payments.anomaly_score.between(0, 10).all()
    assert payments.flagged.sum() <= 0.05 * len(payments)

    recommendations = to_pandas(next_best_channel(spark, folder))
    assert recommendations.customer_id.is_unique
    assert recommendations.score.between(0, 1).all()
