import csv
import io
import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import col, date_from_unix_date

from fundtally.functions import dates, identifiers, labels, money
from fundtally.session import temporary_setting


def assert_maps_to(spark, column_fn, expected, data_type="string"):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert dict(zip(expected, results)) == expected


def test_parses_month_first_dates(spark):
    invalid = [
        "2/30/2024",
        "31/10/2024",
        "1/5/24",
        "1/5/2024 ",
        "1/5/2024\n",
        "1/1/0000",
        "",
    ]
    valid = {"1/5/2024": date(2024, 1, 5), "02/29/2024": date(2024, 2, 29)}
    assert_maps_to(
        spark,
        dates.parse_month_first,
        valid | dict.fromkeys([*invalid, "2024-1-5", None]),
    )


def test_parses_year_first_dates(spark):
    invalid = [
        "2023-02-29",
        "20240105",
        "2024-01",
        "2024-01-05T00",
        "2024-001-05",
        "1/5/2024",
    ]
    valid = {"2024-1-5": date(2024, 1, 5), "2024-01-05": date(2024, 1, 5)}
    assert_maps_to(spark, dates.parse_year_first, valid | dict.fromkeys(invalid))


def test_formats_and_parses_report_dates(spark):
    assert_maps_to(
        spark,
        dates.format_report_day,
        {date(2024, 2, 5): "2024-Feb-05", None: None},
        "date",
    )
    assert_maps_to(spark, dates.month_label, {date(2024, 2, 5): "02-2024"}, "date")
    assert_maps_to(spark, dates.parse_report_day, {"2024-Feb-05": date(2024, 2, 5)})


def test_report_day_sort_keys_are_chronological(spark):
    extreme_days = [-800_000, -719_529, -719_528, -400_000, 2_932_896, 2_932_897]
    epoch_days = sorted([*extreme_days, *range(19_700, 20_100)])
    days_df = spark.createDataFrame(
        [(epoch_day,) for epoch_day in epoch_days], "number int"
    )
    formatted_day = dates.format_report_day(date_from_unix_date("number"))
    sort_keys = [
        row[0]
        for row in days_df.select(dates.report_day_order(formatted_day)).collect()
    ]
    assert sort_keys == sorted(set(sort_keys))
    assert_maps_to(spark, dates.report_day_order, dict.fromkeys(["", "soon", None]))


def test_utc_day_ignores_session_time_zone(spark):
    late_evening = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    with temporary_setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        assert_maps_to(
            spark, dates.utc_day, {late_evening: date(2024, 3, 1)}, "timestamp"
        )


def test_money_sums_exactly_and_rounds_half_away_from_zero(spark):
    amounts = [
        ("a", 1.0),
        ("a", 0.005),
        ("b", -1.005),
        ("c", 1e15),
        ("c", 0.01),
        ("c", -1e15),
    ]
    grouped = spark.createDataFrame(
        [*amounts, ("d", None)], "k string, v double"
    ).groupBy("k")
    totals = dict(grouped.agg(money.round_to_cents(money.exact_sum("v"))).collect())
    assert totals == {"a": 1.01, "b": -1.01, "c": 0.01, "d": None}


def test_normalizes_names_and_identifiers(spark):
    names = {
        "POS-HLD-Gro\u00df\u00a0\tAg ": "HLD-GROSS AG",
        "Z_ ": None,
        "pos-a": "POS-A",
    }
    assert_maps_to(spark, identifiers.clean_name, names)
    assert_maps_to(
        spark,
        identifiers.name_words,
        {"Z_Caf\u00e9 b-52, B": ["52", "B", "CAF"], "-": []},
    )
    assert_maps_to(
        spark,
        identifiers.clean_sedol,
        {" 12a ": "000012A", "12345678": "12345678", " ": None},
    )


def test_sanitized_folder_names_are_path_safe_and_unique(spark):
    funds = ["B & C+", "A/B", "A_B", "A?B", "", "\u00c9", "X" * 300, "X" * 301]
    input_df = spark.createDataFrame([(fund,) for fund in funds], "fund string")
    names = [
        row[0] for row in input_df.select(labels.sanitize_folder_name("fund")).collect()
    ]
    assert names[0] == "B & C+"
    assert len(set(names)) == len(funds)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 200 for name in names
    )
