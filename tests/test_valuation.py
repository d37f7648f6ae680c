"""Test fund valuation on synthetic positions against hand-calculated results."""

from datetime import date

import pytest

from fundtally.operators import valuation
from fundtally.schemas import BONDS, CASH, EQUITIES
from tests import tables
from tests.compare import rows

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 6)
JUNE = date(2024, 6, 28)


@pytest.mark.parametrize("slice_size", [valuation.POSITIONS_PER_SLICE, 1])
def test_holdings_are_carried_forward_at_the_latest_price(
    spark, monkeypatch, slice_size
):
    monkeypatch.setattr(valuation, "POSITIONS_PER_SLICE", slice_size)
    position_rows = [
        ("F", JAN, EQUITIES, "A", 2.0, 7.0),
        ("F", JAN, EQUITIES, "A", 2.0, 7.0),
        ("F", JAN, EQUITIES, "A", None, 1.0),
        ("F", JAN, BONDS, "A", 5.0, None),
        ("F", JAN, CASH, None, None, 100.0),
        ("F", FEB, EQUITIES, "A", 1.0, 0.0),
        (None, JAN, CASH, None, None, 9.0),
    ]
    quotes = [("2/1/2024", "A", 9.0), ("2/1/2024", "A", 10.0), ("2/2/2024", "A", None)]
    quotes.append(("2/3/2024", "A", 20.0))
    columns = "fund datetime financial_type symbol quantity market_value"
    positions_df = tables.positions(spark, columns, position_rows)
    values = rows(valuation.daily_values(positions_df, tables.feed(spark, quotes)))
    assert values[:5] == [
        ("F", JAN, JAN, 0, 5, 115),
        ("F", date(2024, 2, 1), JAN, 2, 3, 141),
        ("F", date(2024, 2, 2), JAN, 2, 3, 141),
        ("F", date(2024, 2, 5), JAN, 2, 3, 181),
        ("F", FEB, FEB, 1, 0, 20),
    ]
    assert (len(values), values[-1]) == (43, ("F", date(2024, 3, 29), FEB, 1, 0, 20))


def test_value_change_attribution(spark):
    position_rows = [
        ("F", JAN, EQUITIES, "KEPT", 2.0, 10.0, 20.0),
        ("F", JAN, EQUITIES, "KEPT", 1.0, 9.0, 9.0),
        ("F", JAN, BONDS, "SOLD", 1.0, 50.0, 50.0),
        ("F", JAN, CASH, None, None, None, 1.005),
        ("F", JUNE, EQUITIES, "KEPT", 5.0, 12.0, 60.0),
        ("F", JUNE, EQUITIES, None, 1.0, 3.0, 3.0),
        ("F", JUNE, None, "KEPT", 1.0, 99.0, 4.0),
        ("NEW", JUNE, CASH, None, None, None, 8.0),
    ]
    columns = "fund datetime financial_type symbol quantity price market_value"
    changes_df = valuation.value_changes(
        tables.positions(spark, columns, position_rows)
    )
    assert rows(changes_df) == [("F", JUNE, JAN, -13.01, 6, -25, -1.01, 7)]
