"""Tests for model accuracy on the holdout set and for data leakage from it."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from martwright import tables
from martwright.errors import ConvergenceError
from martwright.models import conversions, prices, queries
from martwright.models.quality import MODEL_QUALITY
from martwright.sources.catalog import read_tables
from martwright.specifications import load_specification
from martwright.storage.warehouse import Warehouse
from tests.support.building import (
    make_ad_fact,
    campaign,
    make_df,
    make_site_check,
    write_tables,
)
from tests.support.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.messy import MessyDataGenerator

MID_DECEMBER = date(2025, 12, 15)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    """Write the messy tables with modified holdout data and return their path.

    Cost and conversions differ from the cutoff onward, and site checks differ from mid-December onward.
    """
    rows_by_table = MessyDataGenerator(seed=1).tables()
    rows_by_table[tables.DDS_FACT_ADVERTISING] = [
        (
            row
            if row[1] < queries.CUTOFF
            else make_ad_fact(row[1], row[2], "77", row[4], row[6] and 3 * row[6])
        )
        for row in rows_by_table[tables.DDS_FACT_ADVERTISING]
    ]
    rows_by_table[tables.DDS_FACT_SITE_HEALTH] = [
        row if row[1] < MID_DECEMBER else make_site_check(row[1], row[2], 9)
        for row in rows_by_table[tables.DDS_FACT_SITE_HEALTH]
    ]
    return write_tables(tmp_path_factory.mktemp("future"), rows_by_table)


def test_conversion_model_beats_global_rate_baseline(spark, large_agency):
    [(row_count, baseline_mae)] = fetch_sql_rows(
        large_agency,
        """WITH usable AS (FROM dds_fact_advertising WHERE clicks > 0 AND conversions >= 0)
        SELECT count(*), avg(abs(conversions - clicks * rate))
        FROM usable, (SELECT sum(conversions) / sum(clicks) AS rate FROM usable WHERE report_date < '2025-12-01')
        WHERE report_date >= '2025-12-01'""",
    )
    predictions_pdf = queries.conversion_model(spark, large_agency).toPandas()
    assert len(predictions_pdf) == row_count
    assert (
        predictions_pdf.actual - predictions_pdf.expected_conversions
    ).abs().mean() <= 0.85 * baseline_mae


def test_holdout_conversions_do_not_leak_into_predictions(spark, messy, other_future):
    original, modified = (
        collect_sorted_rows(queries.conversion_model(spark, path).drop("actual"))
        for path in (messy, other_future)
    )
    assert_same_rows(original, modified)
    assert all(0 <= prediction < np.inf for *_, prediction in original)


def test_saved_model_reproduces_predictions_after_reload(spark, messy, warehouse):
    facts_df, *dimension_dfs = read_tables(
        spark, messy, tables.DDS_FACT_ADVERTISING, *reversed(tables.DIMENSION_TABLES)
    )
    with warehouse.transaction() as transaction:
        conversions.fit(transaction, facts_df, *dimension_dfs)
        predictions_df = conversions.predict(
            transaction, conversions.filter_valid_facts(facts_df)
        )
        metrics = conversions.evaluate(transaction, predictions_df)
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert collect_sorted_rows(
        conversions.predict(snapshot, conversions.filter_valid_facts(facts_df))
    ) == collect_sorted_rows(predictions_df)
    assert (
        dict(collect_sorted_rows(snapshot.read(MODEL_QUALITY), "measure", "value"))
        == metrics
    )


def test_incident_risk_meets_auc_threshold_and_is_calibrated(spark, large_agency):
    labelled_pdf = queries.site_incident_risk(spark, large_agency).dropna().toPandas()
    is_positive = labelled_pdf.next_day_problem
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    area_under_roc = (
        labelled_pdf.risk.rank()[is_positive].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert area_under_roc >= 0.72
    assert labelled_pdf.risk.mean() == pytest.approx(is_positive.mean(), abs=0.03)


def test_future_site_checks_do_not_leak_into_incident_risk(spark, messy, other_future):
    original, modified = (
        collect_sorted_rows(queries.site_incident_risk(spark, path))
        for path in (messy, other_future)
    )
    assert_same_rows(
        *(
            [(*row[:2], row[3]) for row in rows if row[1] < MID_DECEMBER]
            for rows in (original, modified)
        )
    )
    assert all(0 <= risk <= 1 for *_, risk in original)
    labels_sql = """SELECT a.client_id, a.check_date, b.server_errors > 0 FROM dds_fact_site_health AS a
        LEFT JOIN dds_fact_site_health AS b ON b.client_id = a.client_id AND b.check_date = a.check_date + 1
        WHERE a.check_date >= '2025-12-01'"""
    assert_same_rows([row[:3] for row in original], fetch_sql_rows(messy, labels_sql))


def test_spend_forecast_beats_four_week_mean_baseline(spark, large_agency):
    baselines = fetch_sql_rows(
        large_agency,
        f"""SELECT client_id, coalesce(sum(cost) FILTER (report_date BETWEEN '2025-12-01' AND '2025-12-07'), 0),
            coalesce(sum(cost) FILTER (report_date BETWEEN '2025-11-03' AND '2025-11-30'), 0) / 4
        FROM ({load_specification("campaign_facts")}) GROUP BY client_id HAVING min(report_date) < '2025-12-01'""",
    )
    forecasts = collect_sorted_rows(queries.client_spend_forecast(spark, large_agency))
    assert_same_rows(*([row[:2] for row in rows] for rows in (forecasts, baselines)))
    error, baseline_error = (
        sum(abs(float(row[1]) - float(row[2])) for row in rows)
        for rows in (forecasts, baselines)
    )
    assert error <= 0.9 * baseline_error


def test_holdout_week_does_not_leak_into_spend_forecast(spark, messy, other_future):
    forecast_dfs = (
        queries.client_spend_forecast(spark, path) for path in (messy, other_future)
    )
    original, modified = (
        collect_sorted_rows(forecast, "client_id", "forecast_spend")
        for forecast in forecast_dfs
    )
    assert_same_rows(original, modified)
    assert all(0 <= forecast < np.inf for _, forecast in original)


def test_campaign_segments_have_low_inertia_and_converge(spark, small_agency):
    campaigns_pdf = queries.campaign_segments(spark, small_agency).toPandas()
    log_features = np.log(campaigns_pdf[["ctr", "cpc", "daily_spend"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(segments) -> float:
        return (
            (
                (scaled_features - scaled_features.groupby(segments).transform("mean"))
                ** 2
            )
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(campaigns_pdf.segment).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert compute_inertia(campaigns_pdf.segment) <= 0.45 * compute_inertia(
        np.zeros(len(scaled_features))
    )
    assert compute_inertia(nearest_centroid) > 0.98 * compute_inertia(
        campaigns_pdf.segment
    )


def test_identical_campaigns_share_one_segment(spark, tmp_path):
    facts = [make_ad_fact(MID_DECEMBER, campaign_id, "0.10") for campaign_id in "abc"]
    segments_df = queries.campaign_segments(
        spark, write_tables(tmp_path, {tables.DDS_FACT_ADVERTISING: facts})
    )
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * 3


def assert_matches_least_squares(benchmark_pdf: pd.DataFrame) -> None:
    design_matrix = pd.get_dummies(benchmark_pdf[["client_id", "platform"]]).to_numpy(
        float
    )
    coefficients = np.linalg.lstsq(design_matrix, np.log(benchmark_pdf.cpc))[0]
    np.testing.assert_allclose(
        benchmark_pdf.expected_cpc, np.exp(design_matrix @ coefficients), rtol=1e-9
    )


def test_expected_cpc_matches_dense_least_squares(spark, messy):
    facts_df, campaigns_df = read_tables(
        spark, messy, tables.DDS_FACT_ADVERTISING, tables.DDS_CAMPAIGNS
    )
    benchmark_pdf = prices.fit_price_benchmark(facts_df, campaigns_df).toPandas()
    cpc_sql = f"""SELECT client_id, platform, sum(cost)::DOUBLE / sum(clicks) FROM ({load_specification("campaign_facts")})
        WHERE cost > 0 AND clicks > 0 AND platform IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in benchmark_pdf.itertuples(index=False)],
        fetch_sql_rows(messy, cpc_sql),
    )
    assert_matches_least_squares(benchmark_pdf)
    with pytest.raises(ConvergenceError):
        prices.fit_price_benchmark(facts_df, campaigns_df, max_steps=1)


def test_price_benchmark_handles_200_platforms_in_disconnected_groups(spark):
    rng = np.random.default_rng(1)
    client_platforms = ((0, 1), (1, 2), (1, 2, 3), (3, 4), (4,))
    campaigns = [
        campaign(
            f"{group}/{client_index}/{platform}",
            f"{group}/{client_index}",
            f"{group}/{platform}",
        )
        for group in range(40)
        for client_index, platforms in enumerate(client_platforms)
        for platform in platforms
    ]
    facts = [
        make_ad_fact(date(2026, 1, 1), campaign_id, str(rng.integers(1, 999)))
        for campaign_id, *_ in campaigns
    ]
    input_dfs = make_df(spark, tables.DDS_FACT_ADVERTISING, facts), make_df(
        spark, tables.DDS_CAMPAIGNS, campaigns
    )
    benchmark_pdf = prices.fit_price_benchmark(*input_dfs).toPandas()
    assert benchmark_pdf.platform.nunique() == 200
    assert_matches_least_squares(benchmark_pdf)


@pytest.mark.parametrize(
    "name",
    [
        "conversion_model",
        "site_incident_risk",
        "client_spend_forecast",
        "campaign_segments",
        "click_price_benchmark",
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty, name):
    assert getattr(queries, name)(spark, empty).isEmpty()
