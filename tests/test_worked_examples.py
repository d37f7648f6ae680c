"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timezone

import pytest

from fundtally.queries.catalog import QUERIES
from fundtally.schemas import BONDS, CASH, EQUITIES
from tests.compare import sort_rows, rows
from tests.tables import write_tables

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)
APR = date(2024, 4, 30)
QUOTE_COLUMNS = "datetime symbol price"


def first(day):
    return day.replace(day=1)


def at(month, day=1):
    return datetime(2025, month, day, tzinfo=timezone.utc)


def table(columns, *values, **defaults):
    """Build records with sequential IDs starting at 1."""
    records = (dict(zip(columns.split(), row)) for row in values)
    return [
        {"id": row_id, **defaults, **row} for row_id, row in enumerate(records, start=1)
    ]


def held(columns, *values):
    """Build position records, defaulting to fund F, equity A and the January report date."""
    return table(
        columns, *values, fund="F", financial_type=EQUITIES, symbol="A", datetime=JAN
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


@pytest.fixture
def january():
    """Return inputs with four breaks (6, -8, 6, no value) against a reference price of 10."""
    lots = [
        (12, 3, 36),
        (9, 8, 72),
        (13, 2, 26),
        (11, None, 5),
        (10, 1, 10),
        (None, 4, None),
    ]
    lots.append((1, 1, 100, CASH))
    return {
        "funds_report": held("price quantity market_value financial_type", *lots),
        "equity_prices": table(
            QUOTE_COLUMNS, ("1/30/2024", "A", 10), ("1/2/2024", "A", 12)
        ),
    }


def test_largest_breaks(run, january):
    ranked = [(1, 2, "F", "A", -1, -8), (2, 1, "F", "A", 2, 6), (3, 3, "F", "A", 3, 6)]
    assert run("largest_breaks", **january) == [
        (first(JAN), EQUITIES, *row) for row in ranked
    ]


def test_break_summary(run, january):
    rollup_levels = [
        (0, "ALL", "ALL", "ALL"),
        (1, "F", "ALL", "ALL"),
        (2, "F", EQUITIES, "ALL"),
        (3, "F", EQUITIES, "2024-01"),
    ]
    assert run("break_summary", **january) == [
        (*level, 6, 4, 1, 20) for level in rollup_levels
    ]


def test_revalue_funds(run, january):
    assert run("revalue_funds", **january) == [("F", JAN, 7, 5, 249, 18 * 10 + 5 + 100)]


def test_persistent_breaks(run):
    dates = [date(2023, 11, 30), date(2023, 12, 31), JAN, FEB, MAR, APR]
    positions = held("datetime price", *zip(dates, [11, 7, 12, 10, 11, 11]), (JAN, 10))
    quotes = table(QUOTE_COLUMNS, *[(f"{day:%m/%d/%Y}", "A", 10) for day in dates])
    actual = run("persistent_breaks", funds_report=positions, equity_prices=quotes)
    assert actual == [("F", EQUITIES, "A", date(2023, 11, 1), first(JAN), 3, 3)]


def test_trace_stale_breaks(run):
    dates = ["3/31/2024", "3/31/2024", "1/31/2024", "1/30/2024"]
    quotes = table("datetime price", *zip(dates, [10, 9, 8, 7]), symbol="A")
    positions = held("price datetime", *[(price, MAR) for price in (9, 8, 7, 10)])
    assert run("trace_stale_breaks", funds_report=positions, equity_prices=quotes) == [
        (1, 9, 10, MAR, MAR, "other_quote"),
        (2, 8, 10, MAR, JAN, "stale"),
        (3, 7, 10, MAR, None, "unexplained"),
    ]


def test_reconcile_as_of(run):
    dates = ["2/29/2024", "2/29/2024", "3/30/2024", "4/1/2024"]
    quotes = table("datetime price", *zip(dates, [9, 10, None, 20]), symbol="A")
    positions = held("datetime price", (JAN, 11), (FEB, 11), (MAR, None))
    assert run("reconcile_as_of", funds_report=positions, equity_prices=quotes) == [
        (1, None, None, None, None),
        (2, FEB, 10, 0, 1),
        (3, FEB, 10, 31, None),
    ]


def test_compare_reconciliation_runs(run):
    quote_rows = [
        ("A", 10, at(1)),
        ("A", 11, at(3)),
        ("B", 5, at(2)),
        ("C", None, at(1)),
    ]
    quotes = table(
        "symbol price received_at",
        *quote_rows,
        ("C", None, at(3)),
        datetime="1/31/2024",
    )
    positions = held("symbol", *"ABCD")
    actual = run(
        "compare_reconciliation_runs", funds_report=positions, equity_prices=quotes
    )
    assert actual == [(1, "revised", JAN, 10, JAN, 11), (2, "new", None, None, JAN, 5)]


def test_holding_changes(run):
    before = [(JAN, "A", 1), (JAN, "A", 2), (JAN, "B", 5), (JAN, "C", 1), (JAN, "D", 2)]
    after = [(APR, "A", 4), (APR, "B", None), (APR, "C", 1.0005), (APR, "E", 7)]
    changes = [
        ("A", "increased", 3, 4),
        ("B", "reduced", 5, 0),
        ("D", "closed", 2, None),
    ]
    positions = held("datetime symbol quantity", *before, *after)
    assert run("holding_changes", funds_report=positions) == [
        ("F", APR, EQUITIES, symbol, JAN, *change)
        for symbol, *change in [*changes, ("E", "opened", None, 7)]
    ]


def test_asset_allocation(run):
    position_rows = [
        (EQUITIES, 50),
        (EQUITIES, -25),
        (BONDS, 25),
        (CASH, 9),
        (None, 1),
        (CASH, 3, FEB),
    ]
    positions = held("financial_type market_value datetime", *position_rows)
    actual = run("asset_allocation", funds_report=positions)
    assert actual == [
        ("F", JAN, 25, 25, 9, 1, 0.75, 0.625),
        ("F", FEB, 0, 0, 3, 0, None, None),
    ]


def test_instrument_exposure(run):
    lots = [
        ("F", 1, 30),
        ("F", 2, 30),
        ("G", None, 40),
        ("H", -1, 40),
        ("H", 99, 99, first(JAN)),
    ]
    positions = held("fund quantity market_value datetime", *lots)
    actual = run("instrument_exposure", funds_report=positions)
    assert actual == [(first(JAN), EQUITIES, "A", 3, 2, 140, "G")]


def test_cumulative_fund_pl(run):
    position_rows = [
        ("F", JAN, 4),
        ("F", first(JAN), 1.005),
        ("F", MAR, -2),
        ("G", MAR, None),
    ]
    assert run(
        "cumulative_fund_pl",
        funds_report=held("fund datetime realised_pl", *position_rows),
    ) == [
        ("F", first(JAN), 5.01, 5.01, 0, True),
        ("F", first(MAR), -2, 3.01, 2, False),
        ("G", first(MAR), 0, 0, 0, True),
    ]


def test_fund_monthly_returns(run):
    position_rows = [
        (JAN, 80, None),
        (first(FEB), 999, 999),
        (FEB, 100, 20),
        (APR, 50, 5),
    ]
    positions = held("datetime market_value realised_pl", *position_rows)
    assert run("fund_monthly_returns", funds_report=positions) == [
        ("F", first(JAN), None, 80, 0, None, None),
        ("F", first(FEB), 80, 100, 20, 0.25, 1.25),
        ("F", first(APR), None, 50, 5, None, None),
    ]


def test_pl_contributors(run):
    lots = zip("AABCDEEG", [1, 2, 5, 3, 1, 4, -4, -0.125])
    ranked = [("gain", 1, "B", 5), ("gain", 2, "A", 3), ("gain", 3, "C", 3)]
    ranked.append(("loss", 1, "G", -0.13))
    actual = run("pl_contributors", funds_report=held("symbol realised_pl", *lots))
    assert actual == [("F", JAN, *row) for row in ranked]


def test_price_feed_quality(run):
    dates = ["1/31/2024", "01/31/2024", "4/30/2024", "4/30/2024", "2024-01-05"]
    equities = table("datetime price", *zip(dates, [1, 2, None, 3, 0]), symbol="A")
    bonds = table(
        "datetime isin price", ("2024-02-30", "A", 1), ("2024-01-05", None, 1)
    )
    assert run("price_feed_quality", equity_prices=equities, bond_prices=bonds) == [
        (EQUITIES, "A", 5, 1, 2, 1, JAN, APR, 2),
        (BONDS, "A", 1, 1, 0, 0, None, None, 0),
    ]


def test_stale_price_runs_and_price_jumps(run):
    series = enumerate([8, 10, 10, None, 10, 10, 10, -1, 5, 5, 5, 5], start=1)
    quotes = table(
        QUOTE_COLUMNS,
        *[(f"1/{day}/2024", "A", price) for day, price in [*series, (3, 2)]],
    )
    expected_stale_run = (EQUITIES, "A", date(2024, 1, 2), date(2024, 1, 7), 10, 5)
    expected_jump = (EQUITIES, "A", date(2024, 1, 9), 5, date(2024, 1, 7), 10, -0.5)
    assert run("stale_price_runs", equity_prices=quotes) == [expected_stale_run]
    assert run("price_jumps", equity_prices=quotes) == [expected_jump]


def test_security_master(run):
    position_rows = [
        ("F", "POS-Acme \tInc ", "2"),
        ("G", "acme inc", "1"),
        (None, "Z_Z_Acme"),
        ("F", " "),
    ]
    actual = run(
        "security_master", funds_report=held("fund security_name sedol", *position_rows)
    )
    assert actual == [(EQUITIES, "A", "ACME INC", "1", None, 2, 2)]


def test_missing_reports(run):
    positions = held(
        "fund datetime", ("F", JAN), ("F", APR), ("G", FEB), ("UNLISTED", FEB)
    )
    funds = table("fund_name", *"fFgh")
    assert run("missing_reports", funds_report=positions, fund_list=funds) == [
        ("F", first(FEB), "gap"),
        ("G", first(JAN), "before_first"),
        ("G", first(APR), "after_last"),
        *[("H", first(month), "never_reported") for month in (JAN, FEB, APR)],
    ]


def test_order_violations(run):
    rules = table("step_seq_id step_dep_id", (1, 0), (2, 1), (2, 1), (3, 2), unit_nbr=1)
    attempts = [
        (1, 1, "done", at(4, 1), at(4, 3)),
        (2, 2, "failed", at(4, 2), at(4, 2)),
    ]
    attempts += [(3, 2, None, at(4, 3)), (4, 3, "done", at(4, 9), at(4, 9))]
    runs = table(
        "attempt_id step_seq_id outcome started_at finished_at", *attempts, unit_nbr=1
    )
    actual = run("order_violations", dependency_rule=rules, step_runs=runs)
    assert actual == [(2, 1, 1, 2, at(4, 2), at(4, 3)), (4, 2, 1, 3, at(4, 9), None)]


def test_validate_positions(run):
    (valid_row,) = held("price quantity realised_pl market_value", (2, 3, 0, 6.005))
    invalid_cases = {
        "missing_key": {"symbol": None},
        "unknown_type": {"financial_type": "EQUITIES"},
        "missing_number": {"realised_pl": None},
        "value_mismatch": {"market_value": 6.02},
        "isin_mismatch": {"isin": "a"},
        "bad_sedol": {"sedol": "123456"},
    }
    invalid_rows = [
        {**valid_row, **overrides, "id": n}
        for n, overrides in enumerate(invalid_cases.values(), start=2)
    ]
    assert run("validate_positions", funds_report=[valid_row, *invalid_rows]) == [
        *enumerate(invalid_cases, start=2)
    ]


def test_validate_dependencies(run):
    rules = table(
        "step_seq_id step_dep_id", (1, 0), (2, 1), (2, 1), (3, 3), (4, 9), unit_nbr=1
    )
    name_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "C"), (4, None), (5, "e")]
    names = table("step_seq_id step_prog_name", *name_rows, unit_nbr=1)
    issues = [(2, "repeated_rule"), (3, "self_dependency"), (3, "conflicting_names")]
    issues += [(4, "missing_parent"), (4, "unnamed"), (5, "no_rule")]
    actual = run("validate_dependencies", dependency_rule=rules, prog_name=names)
    assert actual == sort_rows((1, *issue) for issue in issues)
