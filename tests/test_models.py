"""Tests for model performance on holdout data and for data leakage."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, upper, when

from dealerlake.layers import views
from dealerlake.models import anomalies, forecast, imputation, queries, retention
from dealerlake.storage.scratch import materialize
from tests.support import make_df


@pytest.fixture(scope="module")
def curated(spark, large_sample_dir):
    return materialize(views.read_curated(spark, large_sample_dir), "curated")


@pytest.fixture(scope="module")
def requests(curated):
    return curated.toArrow().to_pandas()


def local(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def area_under_curve(is_positive, scores):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def test_retention_model_beats_reason_baseline_without_label_leakage(curated, requests):
    scored = local(retention.score_requests(curated), "_periodo", "_record_hash")

    labeled = requests[requests.estado.str.upper().isin(["BAJA", "RETENIDO"])]
    is_retained = labeled.estado.str.upper() == "RETENIDO"
    reason = labeled.motivo.str.upper().fillna("?")
    is_train = labeled["_periodo"] < "2025-05"
    retention_rates = is_retained[is_train].groupby(reason).mean()
    baseline_scores = (
        reason[~is_train].map(retention_rates).fillna(is_retained[is_train].mean())
    )
    assert len(scored) == len(baseline_scores)
    assert scored.probability.mean() == pytest.approx(scored.retained.mean(), abs=0.05)
    baseline_auc = area_under_curve(is_retained[~is_train], baseline_scores)
    assert area_under_curve(scored.retained, scored.probability) >= baseline_auc + 0.05

    is_holdout_positive = (col("_periodo") >= "2025-05") & (
        upper("estado") == "RETENIDO"
    )
    masked_df = curated.withColumn(
        "estado", when(is_holdout_positive, "BAJA").otherwise(col("estado"))
    )
    rescored = local(retention.score_requests(masked_df), "_periodo", "_record_hash")
    np.testing.assert_allclose(rescored.probability, scored.probability, atol=1e-6)


def test_imputation_beats_median_baseline_without_holdout_leakage(curated, requests):
    estimated = local(imputation.estimate_amounts(curated), "_periodo", "_record_hash")
    labeled = requests.dropna(subset="monto_total")
    y_train = labeled[
        ~labeled["_record_hash"].str[0].isin(["0", "1"])
    ].monto_total.astype(float)
    assert len(estimated) == len(requests) - len(y_train)
    holdout = estimated[estimated.row_role == "holdout"]
    y_true = holdout.monto_total.astype(float)
    median_abs_error = (y_true - holdout.estimate).abs().median()
    assert median_abs_error <= 0.3 * (y_true - y_train.median()).abs().median()

    is_holdout = col("_record_hash") < "2"
    inflated_amount = col("monto_total") * when(is_holdout, 100).otherwise(1)
    reestimated_df = imputation.estimate_amounts(
        curated.withColumn("monto_total", inflated_amount)
    )
    assert local(reestimated_df, "_periodo", "_record_hash").estimate.equals(
        estimated.estimate
    )


def test_forecast_beats_trailing_mean_baseline_without_lookahead(curated, requests):
    daily = local(forecast.forecast_daily_requests(curated), "ruc_entidad", "fecha")

    counts = (
        requests[requests.ruc_entidad > ""]
        .groupby(["ruc_entidad", "fecha_evento"])
        .size()
    )
    trailing_counts = (
        counts.loc[:, date(2025, 5, 4) : date(2025, 5, 31)].groupby("ruc_entidad").sum()
    )
    assert len(daily) == 30 * len(trailing_counts)
    np.testing.assert_allclose(
        daily.baseline, daily.ruc_entidad.map(trailing_counts) / 28
    )
    assert daily.actual.tolist() == [
        counts.get(key, 0) for key in zip(daily.ruc_entidad, daily.fecha)
    ]
    assert (daily.forecast >= 0).all()
    assert ((daily.forecast - daily.actual) ** 2).sum() < (
        (daily.baseline - daily.actual) ** 2
    ).sum()

    reforecast_df = forecast.forecast_daily_requests(
        curated.where("fecha_evento < '2025-06-01'")
    )
    np.testing.assert_allclose(
        local(reforecast_df, "ruc_entidad", "fecha").forecast, daily.forecast
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_non_empty(spark, request, tables):
    dealers = local(
        queries.entity_segments(spark, request.getfixturevalue(tables)), "ruc_entidad"
    )
    features = dealers[["retained_share", "ticket_promedio", "key_ok_share"]]
    features = features.assign(volume=np.log(dealers.events))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(dealers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert dealers.events.min() >= 10
    assert centroids.sort_values("volume").index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == dealers.segment).mean() >= 0.95
    assert (
        distances[dealers.index, dealers.segment].sum()
        <= 0.65 * (features.to_numpy() ** 2).sum()
    )


def test_injected_anomalies_rank_highest_in_their_period(spark):
    # Synthetic data: in March, dealer "7" triples its amounts and "8" claims unreported requests.
    rng, report, claims = random.Random(5), [], []
    for period in ("2025-01", "2025-02", "2025-03"):
        for dealer in range(30):
            markup = 3 if (dealer, period) == (7, "2025-03") else 1
            for _ in range(20 + 10 * dealer):
                amount = Decimal(rng.randint(10, 50) * markup)
                outcome = rng.choice(["BAJA", "RETENIDO", "BAJA", "ANULADO", None])
                details = (
                    date(2025, 1, 1),
                    period,
                    str(dealer),
                    outcome,
                    amount,
                    amount,
                    True,
                )
                report.append((f"9{len(report):08}", *details))
                is_unreported = rng.random() < (
                    0.6 if (dealer, period) == (8, "2025-03") else 0.03
                )
                claims.append(
                    (f"8{len(report):08}", *details) if is_unreported else report[-1]
                )
    report.append(
        ("900000000", date(2025, 1, 2), "2025-03", "tiny", "ANULADO", None, None, True)
    )
    schema = (
        "telefono_cliente string, fecha_evento date, _periodo string, ruc_entidad string, "
        "estado string, monto_total decimal(18,2), total decimal(18,2), dq_key_ok boolean"
    )
    ranked_df = anomalies.rank_dealers(
        make_df(spark, schema, report), make_df(spark, schema, claims)
    )
    ranking = local(ranked_df, "_periodo", "rank_no")
    march = ranking[ranking["_periodo"] == "2025-03"]

    assert march.rank_no.tolist() == list(range(1, 32))
    assert march.set_index("ruc_entidad").anomaly_score["tiny"] < 1
    top_signals = dict(zip(march.ruc_entidad[:2], march.main_signal))
    assert top_signals == {"7": "ticket", "8": "unreported_claim"}
    assert (
        march.anomaly_score[:2].min()
        > 2 * ranking.anomaly_score.drop(march.index[:2]).max()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "output"),
    [
        (queries.retention_model, "probability"),
        (queries.amount_imputation, "estimate"),
        (queries.daily_forecast, "forecast"),
        (queries.entity_segments, "segment"),
        (queries.entity_anomaly_scores, "anomaly_score"),
    ],
)
def test_outputs_are_finite_on_edge_case_and_empty_input(
    spark, request, query, output, tables
):
    values = query(spark, request.getfixturevalue(tables)).toArrow()[output].to_numpy()
    assert np.isfinite(values).all()
    assert (len(values) == 0) == (tables == "empty_dir")


def test_retention_uses_default_probability_without_training_data(spark, awkward_dir):
    scored_df = retention.score_requests(
        views.read_curated(spark, awkward_dir), "1999-01"
    )
    assert scored_df.select("probability").distinct().collect() == [(0.5,)]
