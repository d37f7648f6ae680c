"""Portfolio analytics: asset allocation, holding changes, exposure and fund similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    stack,
    struct,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.money import sum_or_zero
from fundtally.operators.positions import (
    REPORT_KEYS,
    SECURITY_KEYS,
    filter_reported_positions,
    is_known_security,
    get_latest_reports,
    build_report_calendar,
)
from fundtally.operators.similarity import (
    group_equal_sets,
    find_approx_nearest_pairs,
    expand_to_owner_pairs,
    find_similar_pairs,
)
from fundtally.operators.skew import join_lookup
from fundtally.schemas import BONDS, CASH, EQUITIES
from fundtally.workspace import checkpoint


def asset_allocation(positions: DataFrame) -> DataFrame:
    """Compute each report's value by asset class and the concentration of its securities.

    A holding's weight is its share of the report's gross securities value. ``concentration`` is
    the sum of the squared weights (the Herfindahl-Hirschman index).
    """
    holdings = (
        filter_reported_positions(positions)
        .groupBy(*REPORT_KEYS, *SECURITY_KEYS)
        .agg(
            F.sum("market_value").alias("value"),
            F.sum(F.abs("market_value")).alias("gross"),
        )
    )
    financial_type = col("financial_type")
    gross_value = when(is_known_security(), col("gross"))
    gross_total = nullif(F.sum(gross_value), lit(0.0))

    def sum_value_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("value")))

    return holdings.groupBy(REPORT_KEYS).agg(
        sum_value_where(financial_type == EQUITIES).alias("equity_value"),
        sum_value_where(financial_type == BONDS).alias("bond_value"),
        sum_value_where(financial_type == CASH).alias("cash_value"),
        sum_value_where(
            financial_type.isNull() | ~financial_type.isin(EQUITIES, BONDS, CASH)
        ).alias("other_value"),
        (F.max(gross_value) / gross_total).alias("top_weight"),
        (F.sum(gross_value * gross_value) / gross_total / gross_total).alias(
            "concentration"
        ),
    )


def holding_changes(positions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find holdings opened, closed, increased or reduced between a fund's consecutive reports."""
    securities = filter_reported_positions(positions).filter(is_known_security())
    # Emit each position twice: as the new quantity for its report and the old one for the next.
    quantity = coalesce("quantity", lit(0.0))
    null_quantity = lit(None).cast("double")
    comparison_rows = stack(
        lit(2),
        "datetime",
        "before",
        null_quantity,
        quantity,
        "after",
        "datetime",
        quantity,
        null_quantity,
    ).alias("datetime", "previous_date", "old", "new")
    compared = (
        join_lookup(securities, build_report_calendar(positions), REPORT_KEYS)
        .select("fund", *SECURITY_KEYS, comparison_rows)
        .filter(all_not_null("datetime", "previous_date"))
        .groupBy(*REPORT_KEYS, *SECURITY_KEYS, "previous_date")
        .agg(F.sum("old").alias("old_quantity"), F.sum("new").alias("new_quantity"))
    )
    old_qty = col("old_quantity")
    new_qty = col("new_quantity")
    change = (
        when(old_qty.isNull(), "opened")
        .when(new_qty.isNull(), "closed")
        .when(new_qty - old_qty > tolerance, "increased")
        .when(old_qty - new_qty > tolerance, "reduced")
    )
    changes = compared.select(
        *REPORT_KEYS,
        *SECURITY_KEYS,
        "previous_date",
        change.alias("change"),
        old_qty,
        new_qty
    )
    return changes.filter(all_not_null("change"))


def instrument_exposure(positions: DataFrame) -> DataFrame:
    """Compute net exposure per security and month from each fund's last report of the month."""
    market_value = col("market_value")
    return (
        get_latest_reports(positions, per_month=True)
        .filter(is_known_security())
        .groupBy("month_start", *SECURITY_KEYS, "fund")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(market_value).alias("market_value"),
            F.max(market_value).alias("largest"),
        )
        .groupBy("month_start", *SECURITY_KEYS)
        .agg(
            count("*").alias("funds"),
            sum_or_zero("quantity").alias("quantity"),
            sum_or_zero(market_value).alias("market_value"),
            min_by("fund", struct(isnull("largest"), -col("largest"), "fund")).alias(
                "largest_fund"
            ),
        )
    )


def compute_fund_overlap(
    positions: DataFrame, threshold: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Return all fund pairs whose latest portfolios meet the Jaccard similarity threshold."""
    holdings, funds = _deduplicate_portfolios(positions)
    identical_pairs = funds.filter(
        (col("owner") == col("first_owner"))
        & (col("owner") != col("last_owner"))
        & (col("size") >= min_shared)
    ).select(
        col("owner").alias("left"),
        col("owner").alias("right"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    pairs = expand_to_owner_pairs(
        find_similar_pairs(holdings, threshold, min_shared).unionByName(
            identical_pairs
        ),
        funds,
    )
    return pairs.filter(
        (col("left") != col("right")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("fund_a"),
        greatest("one", "other").alias("fund_b"),
        "shared",
        "similarity",
    )


def find_nearest_fund(
    positions: DataFrame, threshold: float = 0.5, tolerance: float = 0.1
) -> DataFrame:
    """Find a peer for each fund whose exact similarity is within ``tolerance`` of the best match.

    Funds with no peer at or above ``threshold`` are omitted.
    """
    holdings, funds = _deduplicate_portfolios(positions)
    symmetric_pairs = stack(lit(2), "left", "right", "right", "left").alias(
        "first_owner", "peer"
    )
    nearest_peers = (
        find_approx_nearest_pairs(holdings, threshold, tolerance)
        .select(symmetric_pairs, "similarity")
        .groupBy("first_owner")
        .agg(
            min_by("peer", struct(-col("similarity"), "peer")).alias("peer"),
            F.max("similarity").alias("similarity"),
        )
    )
    identical_peer = coalesce(
        nullif("first_owner", "owner"), nullif("last_owner", "owner")
    )
    peers = join_lookup(funds, nearest_peers, ["first_owner"], "left").select(
        col("owner").alias("fund"),
        coalesce(identical_peer, "peer").alias("peer"),
        when(identical_peer.isNotNull(), 1.0)
        .otherwise(col("similarity"))
        .alias("similarity"),
    )
    return peers.filter(all_not_null("peer"))


def _deduplicate_portfolios(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the holdings of each distinct latest portfolio and the fund-to-portfolio mapping.

    Identical portfolios are searched only once, under the fund name that sorts first.
    """
    securities = get_latest_reports(positions).filter(is_known_security())
    token = concat_ws(":", "symbol", "financial_type")
    holdings = checkpoint(
        securities.select(col("fund").alias("owner"), token.alias("token")).distinct()
    )
    funds = checkpoint(group_equal_sets(holdings))
    representatives = funds.filter(col("owner") == col("first_owner"))
    return join_lookup(holdings, representatives, ["owner"], "left_semi"), funds
