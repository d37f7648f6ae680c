"""Test that sketches stay within their error bounds and models beat baselines on holdout data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from fundtally.models import break_risk, fund_styles, price_estimates
from fundtally.models.unusual_reports import score_reports
from fundtally.queries import estimates, estimates_sql
from fundtally.queries.inputs import read_feed, read_positions
from fundtally.schemas import CASH, EQUITIES
from fundtally.workspace import save
from tests import tables
from tests.compare import assert_matches_sql, rows, run_sql, to_tuples


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(records, key_length):
    """Index records by their first ``key_length`` columns, which must form a unique key."""
    by_key = {record[:key_length]: record[key_length:] for record in records}
    assert len(by_key) == len(records)
    return by_key


def get_expected_by_key(data_dir, sql, key_length):
    return index_by_key(to_tuples(run_sql(data_dir, sql)), key_length)


def test_break_predictions_beat_historical_fund_rate_baseline(spark, sample_dir):
    predictions = np.array(rows(estimates.predict_price_breaks(spark, sample_dir)))
    baseline = np.array(
        sorted(to_tuples(run_sql(sample_dir, estimates_sql.FUND_RATE_PREDICTIONS)))
    )
    assert np.array_equal(predictions[:, :2], baseline[:, :2])
    assert np.all((predictions[:, 2] >= 0) & (predictions[:, 2] <= 1))
    brier_scores = [
        np.mean((scored[:, 1] - scored[:, 2]) ** 2)
        for scored in (predictions, baseline)
    ]
    assert brier_scores[0] < 0.9 * brier_scores[1]


def test_price_estimates_beat_mean_baseline(spark, sample_dir):
    estimated = index_by_key(
        rows(estimates.estimate_missing_prices(spark, sample_dir)), 2
    )
    reference = get_expected_by_key(sample_dir, estimates_sql.MEAN_AND_TRUE_PRICES, 2)
    assert estimated.keys() == reference.keys()
    assert all(estimate > 0 for (estimate,) in estimated.values())

    def count_within_tolerance(predictions):
        pairs = [
            (predictions[key][0], actual)
            for key, (_, actual) in reference.items()
            if actual
        ]
        return sum(
            abs(predicted - actual) <= 0.01 * actual for predicted, actual in pairs
        )

    assert count_within_tolerance(estimated) > count_within_tolerance(reference)


def test_price_estimate_favours_reliable_fund_and_ignores_quotes_after_cutoff(spark):
    history = [
        (fund, price, date(2024, month, 28))
        for month in range(1, 13)
        for fund, price in (("GOOD", 10.0), ("POOR", 12.0), ("WORSE", 13.0))
    ]
    current = [(fund, 15.0, date(2025, 1, 31)) for fund in ("POOR", "WORSE")]
    priced_in_cents = ("GOOD", 1100.0, date(2025, 1, 31))
    position_rows = [
        (*row, EQUITIES, "AA") for row in [*history, *current, priced_in_cents]
    ]
    positions_df = tables.positions(
        spark, "fund price datetime financial_type symbol", position_rows
    )
    quotes = [(f"{month}/28/2024", "AA", 10.0) for month in range(1, 13)]
    feed_df = tables.feed(spark, [*quotes, ("1/31/2025", "AA", 15.0)])
    estimates_df = price_estimates.estimate_prices(
        positions_df, feed_df, date(2025, 1, 1)
    )
    assert rows(estimates_df) == [(EQUITIES, "AA", 11.0)]


def test_fund_styles_have_low_within_cluster_variance(spark, sample_dir):
    funds_df = estimates.cluster_fund_styles(spark, sample_dir)
    assert_matches_sql(funds_df.drop("cluster"), sample_dir, estimates_sql.ASSET_MIX)
    matrix = np.array(rows(funds_df.drop("fund")))
    points = matrix[:, :3]
    clusters = matrix[:, 3].astype(int)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.97
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.2 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_clustering_separates_similar_asset_mixes(spark):
    cash = {
        f"{group} {n}": 1 + 10 * group + n / 100
        for group in range(4)
        for n in range(50)
    }
    holdings = [
        (fund, *row) for fund in cash for row in [(EQUITIES, 1e4), (CASH, cash[fund])]
    ]
    position_rows = [(*row, date(2024, 1, 31)) for row in holdings]
    positions_df = tables.positions(
        spark, "fund financial_type market_value datetime", position_rows
    )
    assignments = rows(fund_styles.cluster_funds(positions_df), "fund", "cluster")
    group_clusters = {(fund[0], cluster) for fund, cluster in assignments}
    assert sorted(cluster for _, cluster in group_clusters) == [0, 1, 2, 3]


@pytest.mark.parametrize("gap_from", [date(2024, 8, 1), date(2024, 2, 1)])
def test_break_risk_beats_fund_rate_baseline_after_reporting_gap(
    spark, sample_dir, gap_from
):
    cutoff = date(2024, 11, 1)
    date_col = col("datetime")
    positions_df = read_positions(spark, sample_dir).where(
        (date_col < gap_from) | (date_col >= cutoff)
    )
    examples_df = save(
        break_risk.build_examples(positions_df, read_feed(spark, sample_dir))
    )
    train_pdf = examples_df.where(date_col < cutoff).toPandas()
    scored_pdf = (
        break_risk.train(examples_df, cutoff)
        .score(examples_df.where(date_col >= cutoff))
        .toPandas()
    )
    fund_rates = scored_pdf.fund.map(train_pdf.groupby("fund").label.mean()).fillna(
        train_pdf.label.mean()
    )
    assert ((scored_pdf.probability - scored_pdf.label) ** 2).mean() < (
        (fund_rates - scored_pdf.label) ** 2
    ).mean()


def test_flags_only_reports_with_injected_anomalies(spark):
    anomalies = {
        "LOADED THRICE": ({"lines": 60}, "log_positions"),
        "IN CENTS": ({"value": 10_000.0, "profit": 10.0}, "log_value"),
        "ALL CASH": ({"kind": CASH}, "cash_share"),
        "WINDFALL": ({"profit": 40.0}, "profit_rate"),
        "STALE": ({"price": 9.0}, "break_rate"),
    }

    def make_report(
        fund, month, lines=20, kind=EQUITIES, price=10.0, profit=0.1, value=100.0
    ):
        row = (
            fund,
            kind,
            "AA",
            price,
            profit * month,
            value + month,
            date(2024, month, 28),
        )
        return [row] * (lines + month % 2)

    position_rows = [
        row for month in range(1, 10) for row in make_report("STEADY", month)
    ]
    position_rows += make_report("YOUNG", 1) + make_report("YOUNG", 2, lines=900)
    for fund, (overrides, _) in anomalies.items():
        position_rows += [
            row for month in range(1, 9) for row in make_report(fund, month)
        ]
        position_rows += make_report(fund, 9, **overrides)
    columns = "fund financial_type symbol price realised_pl market_value datetime"
    feed_df = tables.feed(
        spark, [(f"{month}/28/2024", "AA", 10.0) for month in range(1, 10)]
    )
    scored_df = score_reports(tables.positions(spark, columns, position_rows), feed_df)
    expected = sorted(
        (fund, date(2024, 9, 28), measure) for fund, (_, measure) in anomalies.items()
    )
    assert rows(scored_df.where("unusual"), "fund", "datetime", "measure") == expected
