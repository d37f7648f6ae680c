"""Daily fund valuation and attribution of value changes between consecutive reports.

Positions without a fund or a date are ignored. Rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    explode,
    greatest,
    inline_outer,
    last_day,
    lead,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    weekday,
    when,
    xxhash64,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.money import (
    exact_difference,
    exact_sum,
    sum_or_zero,
    round_to_cents,
)
from fundtally.operators.positions import (
    REPORT_KEYS,
    SECURITY_KEYS,
    filter_reported_positions,
    is_known_security,
    build_report_calendar,
)
from fundtally.operators.prices import INSTRUMENT_KEYS, get_daily_prices
from fundtally.operators.skew import join_lookup
from fundtally.schemas import CASH

# Larger reports are salted across several tasks before their holdings are exploded by day.
POSITIONS_PER_SLICE = 5_000

_FRIDAY = 4


def daily_values(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each fund's value for every weekday on which one of its reports is effective.

    A report is effective until the fund's next one, and at most to the end of the following month.
    Its equities and bonds with a quantity are ``priced`` at their latest known price, with no
    staleness limit. All other rows are ``unpriced`` and keep their reported value.

    Holdings are joined to price validity intervals rather than to days. The intervals are exploded
    only in the task that aggregates them, so daily holding rows are never shuffled.
    """
    can_be_priced = is_known_security() & all_not_null("quantity")
    holdings = (
        filter_reported_positions(positions)
        .groupBy(
            *REPORT_KEYS,
            when(can_be_priced, col("symbol")).alias("instrument_id"),
            when(can_be_priced, col("financial_type")).alias("security_type"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum("quantity").alias("quantity"),
            F.sum("market_value").alias("market_value"),
        )
    )
    periods = build_report_calendar(positions).select(
        *REPORT_KEYS,
        least(last_day(add_months("datetime", 1)), date_sub("after", 1)).alias("until"),
        ceil(col("positions") / POSITIONS_PER_SLICE).alias("slices"),
    )

    def overlaps_period(span: Column) -> Column:
        return greatest(span["first_day"], "datetime") <= least(
            span["last_day"], "until"
        )

    value_dates = sequence(
        greatest("first_day", "datetime"), least("last_day", "until")
    )
    has_price = all_not_null("price")
    period_holdings = join_lookup(holdings, periods, REPORT_KEYS)
    return (
        join_lookup(period_holdings, _price_spans(feed), INSTRUMENT_KEYS, "left")
        .withColumn("spans", F.filter("spans", overlaps_period))
        .repartition(*REPORT_KEYS, pmod(xxhash64(*INSTRUMENT_KEYS), col("slices")))
        .select(
            *REPORT_KEYS,
            "until",
            "rows",
            "quantity",
            "market_value",
            inline_outer("spans"),
        )
        .withColumn("value_date", explode(value_dates))
        .filter(weekday("value_date") <= _FRIDAY)
        .groupBy("fund", "value_date", col("datetime").alias("report_date"))
        .agg(
            F.sum(when(has_price, col("rows")).otherwise(0)).alias("priced"),
            F.sum(when(~has_price, col("rows")).otherwise(0)).alias("unpriced"),
            sum_or_zero(coalesce(col("quantity") * col("price"), "market_value")).alias(
                "fund_value"
            ),
        )
    )


def value_changes(positions: DataFrame) -> DataFrame:
    """Attribute each report's change in value since the fund's previous report, rounded to cents.

    ``price_effect`` is the gain on the previous quantities of securities priced in both reports,
    using the highest price if there are several lots. ``trade_effect`` is the residual change in
    securities. ``cash_effect`` and ``other_effect`` are the changes in cash and in all other rows.
    """
    holdings = (
        filter_reported_positions(positions)
        .groupBy(*REPORT_KEYS, *SECURITY_KEYS)
        .agg(
            struct(
                exact_sum("quantity").cast("double").alias("quantity"),
                F.max("price").alias("price"),
                exact_sum("market_value").alias("value"),
            ).alias("held")
        )
    )
    # Emit each holding twice: as the new side of one comparison and the old side of the next.
    null = lit(None)
    sides = stack(
        lit(2), "datetime", "before", null, "held", "after", "datetime", "held", null
    ).alias("datetime", "previous_date", "old", "new")
    holding_changes = (
        join_lookup(holdings, build_report_calendar(positions), REPORT_KEYS)
        .select("fund", *SECURITY_KEYS, sides)
        .filter(all_not_null("datetime", "previous_date"))
        .groupBy(*REPORT_KEYS, *SECURITY_KEYS, "previous_date")
        .agg(
            F.max("old.quantity").alias("quantity"),
            exact_difference(F.max("new.price"), F.max("old.price"))
            .cast("double")
            .alias("move"),
            exact_difference(_total(col("new.value")), _total(col("old.value"))).alias(
                "gain"
            ),
        )
    )
    gain = col("gain")
    is_cash = col("financial_type").eqNullSafe(CASH)
    is_security = is_known_security().eqNullSafe(True)
    price_effect = _total(when(is_security, col("quantity") * col("move")))
    amounts = {
        "value_change": _total(gain),
        "price_effect": price_effect,
        "trade_effect": exact_difference(_total(when(is_security, gain)), price_effect),
        "cash_effect": _total(when(is_cash, gain)),
        "other_effect": _total(when(~is_security & ~is_cash, gain)),
    }
    return holding_changes.groupBy(*REPORT_KEYS, "previous_date").agg(
        *[round_to_cents(amount).alias(name) for name, amount in amounts.items()]
    )


def _total(amount: Column) -> Column:
    return coalesce(exact_sum(amount), lit(0))


def _price_spans(feed: DataFrame) -> DataFrame:
    """Return each instrument's price validity intervals as ``spans``.

    The intervals cover all dates: the first has a null start and price, and the last is open-ended.
    There is at most one per day, so the number of calendar days bounds the array size.
    """

    def build_span(start: Column, next_start: Column, price: Column) -> Column:
        end = date_sub(next_start, 1)
        return struct(
            start.alias("first_day"), end.alias("last_day"), price.alias("price")
        )

    next_ref_date = lead("ref_date").over(
        Window.partitionBy(*INSTRUMENT_KEYS).orderBy("ref_date")
    )
    unpriced_span = build_span(
        lit(None).cast("date"), F.min("ref_date"), lit(None).cast("double")
    )
    return (
        get_daily_prices(feed.filter(all_not_null("ref_price")))
        .withColumn(
            "span", build_span(col("ref_date"), next_ref_date, col("ref_price"))
        )
        .groupBy(INSTRUMENT_KEYS)
        .agg(concat(array(unpriced_span), collect_list("span")).alias("spans"))
    )
