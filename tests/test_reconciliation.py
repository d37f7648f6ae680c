"""Test reconciliation and rankings on synthetic funds against hand-calculated results."""

from datetime import date, datetime

import pytest

from fundtally.operators import performance, reconciliation
from fundtally.plans import rankings, reporting
from fundtally.schemas import BONDS, CASH, EQUITIES
from tests import tables
from tests.compare import get_query_plan, rows

JAN = date(2023, 1, 31)
FEB = date(2023, 2, 28)
MAR = date(2023, 3, 31)
RUN_TIME = datetime(2023, 4, 1, 9, 30)


@pytest.fixture
def positions(spark):
    position_rows = [
        ("ALPHA", EQUITIES, "AAA", 10.5, 100.0, JAN),
        ("ALPHA", EQUITIES, "AAA", 11.0, 1.005, FEB),
        ("ALPHA", EQUITIES, "AAA", 12.0, 7.0, MAR),
        ("ALPHA", BONDS, "XX01", 99.0, 900.0, FEB),
        ("ALPHA", CASH, "USD", None, None, JAN),
        ("BETA", EQUITIES, "BBB", 20.0, 60.0, JAN),
        ("BETA", EQUITIES, "ZZZ", 5.0, 50.0, JAN),
        ("BETA", EQUITIES, "BBB", 21.0, -3.0, FEB),
        ("BETA", EQUITIES, "BBB", 22.0, 7.0, MAR),
    ]
    return tables.positions(
        spark, "fund financial_type symbol price realised_pl datetime", position_rows
    )


@pytest.fixture
def feed(spark):
    equity_quotes = [
        ("1/9/2023", "AAA", 9.0),
        ("1/30/2023", "AAA", 10.0),
        ("02/28/2023", "AAA", 11.0),
        ("2/28/2023", "AAA", 10.9),
        ("bad", "AAA", 1.0),
        ("1/30/2023", "BBB", 19.0),
        ("1/31/2023", "BBB", None),
        ("2/27/2023", "BBB", 21.25),
        ("3/31/2022", "BBB", 15.0),
    ]
    return tables.feed(
        spark, equity_quotes, [("2023-02-27", "XX01", 99.5), ("2023-01-31", "ZZZ", 5.0)]
    )


def test_positions_join_to_latest_quote_in_month(store, positions, feed):
    result_df = reporting.reconcile(store, positions, feed, RUN_TIME)
    assert rows(
        result_df, "position_id", "ref_price", "ref_datetime", "datetime", "price_diff"
    ) == [
        (1, 10.0, "2023-Jan-30", "2023-Jan-31", 0.5),
        (2, 11.0, "2023-Feb-28", "2023-Feb-28", 0.0),
        (4, 99.5, "2023-Feb-27", "2023-Feb-28", -0.5),
        (6, None, "2023-Jan-31", "2023-Jan-31", None),
        (8, 21.25, "2023-Feb-27", "2023-Feb-28", -0.25),
    ]


def test_unmatched_positions_include_reason(positions, feed):
    assert rows(
        reconciliation.find_unmatched_positions(positions, feed),
        "position_id",
        "reason",
    ) == [
        (3, "no_quote_in_month"),
        (7, "not_in_feed"),
        (9, "no_quote_in_month"),
    ]


def test_run_is_incomplete_only_when_instrument_is_missing_from_feed(positions, feed):
    assert rows(reconciliation.compute_coverage(positions, feed)) == [
        ("fund", "ALPHA", 2, 0, 3, "Complete"),
        ("fund", "BETA", 2, 1, 2, "Incomplete"),
        ("run", "ALL", 4, 1, 5, "Incomplete"),
    ]


def test_coverage_includes_funds_without_matched_positions(spark):
    position_rows = [
        ("CASH ONLY", CASH, "USD", JAN),
        ("NO SYMBOL", EQUITIES, None, JAN),
        ("NO SYMBOL", EQUITIES, None, FEB),
        ("NO TYPE", None, "AAA", JAN),
        ("UNDATED", EQUITIES, "AAA", None),
        ("UNDATED", EQUITIES, "BBB", JAN),
        (None, EQUITIES, "AAA", JAN),
    ]
    positions_df = tables.positions(
        spark, "fund financial_type symbol datetime", position_rows
    )
    quotes = [("1/9/2023", "AAA", 1.0), ("1/9/2023", None, 1.0), ("bad", "BBB", None)]
    assert rows(
        reconciliation.compute_coverage(positions_df, tables.feed(spark, quotes))
    ) == [
        ("fund", "CASH ONLY", 0, 0, 0, "Complete"),
        ("fund", "NO SYMBOL", 1, 1, 0, "Incomplete"),
        ("fund", "NO TYPE", 0, 0, 0, "Complete"),
        ("fund", "UNDATED", 2, 0, 0, "Complete"),
        ("run", "ALL", 3, 1, 0, "Incomplete"),
    ]


@pytest.mark.parametrize("write", [True, False])
def test_run_status_does_not_recompute_price_join(
    store, positions, feed, tmp_path, write
):
    status_df = reporting.run_reconciliation(
        store, positions, feed, RUN_TIME, str(tmp_path), write
    )
    assert rows(status_df, "fund", "reconciled_rows") == [
        ("ALL", 5),
        ("ALPHA", 3),
        ("BETA", 2),
    ]
    assert "month_start" not in get_query_plan(status_df)

    subset_df = positions.filter("id > 1")
    status_df = reporting.run_reconciliation(
        store, subset_df, feed, RUN_TIME, str(tmp_path), write
    )
    assert rows(status_df, "fund", "reconciled_rows") == [
        ("ALL", 4),
        ("ALPHA", 2),
        ("BETA", 2),
    ]


def test_recording_a_run_is_opt_in_and_idempotent(store, positions, feed):
    reporting.reconcile(store, positions, feed, RUN_TIME).count()
    assert not store.folder.exists()
    with pytest.raises(LookupError):
        reporting.read_recorded_run(store, RUN_TIME)

    for run_time in (RUN_TIME, RUN_TIME.replace(day=2), RUN_TIME):
        reporting.reconcile(store, positions, feed, run_time, write=True)
    history_df = store.price_differences.read()
    run_counts = rows(history_df.groupBy("last_updated").count())
    assert run_counts == [("2023-04-01 09:30:00", 5), ("2023-04-02 09:30:00", 5)]
    assert len(set(rows(history_df, "id"))) == 10


def test_ranking_views(spark, positions):
    rankings.publish_views(positions)
    assert rows(spark.sql(f"SELECT * FROM {rankings.MONTHLY_VIEW}")) == [
        (2, JAN, "BETA", 110.0),
        (2, FEB, "ALPHA", 1.01),
        (2, MAR, "ALPHA", 7.0),
    ]
    assert rows(spark.sql(f"SELECT * FROM {rankings.ALL_TIME_VIEW}")) == [("ALPHA", 2)]


def test_rank_ten_is_the_winner_only_among_exactly_ten_funds(spark):
    position_rows = [
        (f"F{number:02}", EQUITIES, float(number), report_date)
        for report_date, num_funds in ((JAN, 9), (FEB, 10), (MAR, 11))
        for number in range(1, num_funds + 1)
    ]
    positions_df = tables.positions(
        spark, "fund financial_type realised_pl datetime", position_rows
    )
    totals_df = performance.equity_totals(positions_df)
    winners = rows(performance.get_monthly_winners(totals_df), "datetime", "fund")
    assert winners == [(JAN, "F09"), (FEB, "F10"), (MAR, "F11")]
    tenth_ranked = rows(performance.get_fund_at_rank(totals_df), "datetime", "fund")
    assert tenth_ranked == [(FEB, "F10"), (MAR, "F10")]
