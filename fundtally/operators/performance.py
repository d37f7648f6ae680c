"""Fund rankings by realised profit and loss (P/L).

Funds are ranked only against funds with exactly the same report date. Totals are exact decimals
and are rounded only after ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.dates import month_label
from fundtally.functions.money import (
    exact_difference,
    exact_sum,
    sum_or_zero,
    round_to_cents,
)
from fundtally.operators.positions import (
    REPORT_KEYS,
    filter_reported_positions,
    is_equity,
)
from fundtally.operators.skew import top_n_per_group, with_row_number
from fundtally.workspace import checkpoint


def equity_totals(positions: DataFrame) -> DataFrame:
    """Return each report's exact equity P/L as ``total_pl``, or null if all values are null."""
    equities = filter_reported_positions(positions.filter(is_equity()))
    return equities.groupBy("datetime", "fund").agg(
        exact_sum("realised_pl").alias("total_pl")
    )


def number_funds(totals: DataFrame) -> DataFrame:
    """Number funds by name within each date as ``fund_no`` and round totals to cents."""
    numbered = with_row_number(checkpoint(totals), "fund_no", ["datetime"], ["fund"])
    return numbered.select(
        "datetime", "fund_no", "fund", round_to_cents("total_pl").alias("total_pl")
    )


def get_monthly_winners(totals: DataFrame) -> DataFrame:
    """Return the fund with the highest total on each date, breaking ties by ascending name.

    ``rank`` counts up from the lowest total, so it equals the number of funds on that date.
    """
    winners = totals.groupBy("datetime").agg(
        count("*").alias("rank"), _top_fund_by("total_pl")
    )
    return winners.select(
        "rank",
        "datetime",
        "best.fund",
        round_to_cents("best.total_pl").alias("total_pl"),
    )


def count_wins(winners: DataFrame) -> DataFrame:
    """Return each fund's win count (``ranking``) and its first and last win dates."""
    return winners.groupBy("fund").agg(
        count("*").alias("ranking"),
        F.min("datetime").alias("first_win"),
        F.max("datetime").alias("last_win"),
    )


def get_top_funds_by_wins(winners: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` funds by win count, regardless of P/L size."""
    ordered = count_wins(winners).orderBy(desc("ranking"), "fund")
    return ordered.limit(top_n).select("fund", "ranking")


def get_top_funds_by_date(totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` funds on each date, with ``place`` 1 for the highest total."""
    top_funds = top_n_per_group(
        totals, ["datetime"], [desc_nulls_last("total_pl"), "fund"], top_n
    )
    return top_funds.select(
        "datetime", "place", "fund", round_to_cents("total_pl").alias("total_pl")
    )


def rank_funds(totals: DataFrame) -> DataFrame:
    """Rank funds within each date by ascending total (nulls last), then by descending name."""
    totals = checkpoint(totals)
    ranked_desc = with_row_number(
        totals, "from_top", ["datetime"], [-col("total_pl"), "fund"]
    )
    # Safe to broadcast: there is only one row per date.
    fund_counts = broadcast(totals.groupBy("datetime").agg(count("*").alias("funds")))
    return ranked_desc.join(fund_counts, "datetime").select(
        "datetime",
        "fund",
        month_label("datetime").alias("month_year"),
        (col("funds") + 1 - col("from_top")).alias("rank"),
        round_to_cents("total_pl").alias("total_pl"),
    )


def get_fund_at_rank(totals: DataFrame, rank: int = 10) -> DataFrame:
    """Return each date's fund at ``rank`` in ``rank_funds`` order, if it has that many funds."""
    order_by = [asc_nulls_last("total_pl"), desc("fund")]
    funds_at_rank = top_n_per_group(totals, ["datetime"], order_by, rank).filter(
        col("place") == rank
    )
    return funds_at_rank.select(
        col("place").alias("rank"),
        "datetime",
        "fund",
        round_to_cents("total_pl").alias("total_pl"),
    )


def number_holdings(positions: DataFrame) -> DataFrame:
    """Number equity positions by id within each fund and month, and add a month label."""
    equities = filter_reported_positions(positions.filter(is_equity()))
    numbered = with_row_number(equities, "holding_no", ["fund", "month_start"], ["id"])
    month_year = month_label("datetime").alias("month_year")
    return numbered.select(
        "id", "fund", "symbol", "datetime", month_year, "realised_pl", "holding_no"
    )


def cumulative_pl(positions: DataFrame) -> DataFrame:
    """Compute each fund's equity P/L, running total and drawdown by calendar month."""
    monthly_pl = (
        filter_reported_positions(positions.filter(is_equity()))
        .groupBy("fund", "month_start")
        .agg(exact_sum(coalesce("realised_pl", lit(0.0))).alias("month_pl"))
    )
    # Safe to broadcast: there is only one row per month.
    top_funds = broadcast(
        monthly_pl.groupBy("month_start").agg(_top_fund_by("month_pl"))
    )
    fund_window = Window.partitionBy("fund").orderBy("month_start")
    running_totals = monthly_pl.withColumn(
        "running", F.sum("month_pl").over(fund_window)
    )
    drawdown = exact_difference(F.max("running").over(fund_window), col("running"))
    return running_totals.join(top_funds, "month_start").select(
        "fund",
        "month_start",
        round_to_cents("month_pl").alias("month_pl"),
        round_to_cents("running").alias("cumulative_pl"),
        round_to_cents(drawdown).alias("drawdown"),
        (col("fund") == col("best.fund")).alias("is_best"),
    )


def compute_monthly_returns(positions: DataFrame) -> DataFrame:
    """Compute P/L and growth of each month's last report relative to the previous month's value."""
    reports = (
        filter_reported_positions(positions)
        .groupBy(*REPORT_KEYS, "month_start")
        .agg(
            sum_or_zero("market_value").alias("value"),
            sum_or_zero("realised_pl").alias("pl"),
        )
    )
    fund_window = Window.partitionBy("fund").orderBy("datetime")
    is_superseded = lead("month_start").over(fund_window).eqNullSafe(col("month_start"))
    month_ends = reports.withColumn("superseded", is_superseded).filter(
        ~col("superseded")
    )
    is_consecutive = lag("month_start").over(fund_window) == add_months(
        "month_start", -1
    )
    month_ends = month_ends.withColumn(
        "start_value", when(is_consecutive, lag("value").over(fund_window))
    )
    base_value = when(col("start_value") > 0, col("start_value"))
    return month_ends.select(
        "fund",
        "month_start",
        "start_value",
        col("value").alias("end_value"),
        col("pl").alias("realised_pl"),
        (col("pl") / base_value).alias("realised_return"),
        (col("value") / base_value).alias("growth"),
    )


def get_top_contributors(positions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the equities with the largest gains and the largest losses in each report."""
    totals = (
        positions.filter(
            is_equity() & all_not_null(*REPORT_KEYS, "symbol", "realised_pl")
        )
        .groupBy(*REPORT_KEYS, "symbol")
        .agg(exact_sum("realised_pl").alias("total_pl"))
        .filter(col("total_pl") != 0)
        .withColumn("side", when(col("total_pl") > 0, "gain").otherwise("loss"))
    )
    contributors = top_n_per_group(
        totals, [*REPORT_KEYS, "side"], [F.abs("total_pl").desc(), "symbol"], top_n
    )
    return contributors.select(
        *REPORT_KEYS,
        "side",
        "place",
        "symbol",
        round_to_cents("total_pl").alias("total_pl")
    )


def _top_fund_by(amount_col: str) -> Column:
    """Aggregate to the fund with the highest ``amount_col`` (nulls last, ties by ascending name)."""
    sort_key = struct(col(amount_col).isNull(), -col(amount_col), "fund")
    return min_by(struct("fund", amount_col), sort_key).alias("best")
