"""DuckDB reference SQL for the estimation queries.

Provides expected results for exact queries and ground truth for approximate ones.
"""

from fundtally.queries.holdings_sql import PORTFOLIO_PAIRS
from fundtally.queries.inputs_sql import FEED, HAS_REPORT_KEY, IS_SECURITY, MATCHED

_HELD_SECURITIES = f"SELECT * FROM funds_report WHERE {IS_SECURITY} AND {HAS_REPORT_KEY} AND symbol IS NOT NULL"

FIT_MARKET_BETAS = f"""
WITH {FEED}, returns AS (
    SELECT m.security_type, m.instrument_id, ln(m.ref_price / b.ref_price) AS own,
        median(ln(m.ref_price / b.ref_price)) OVER (PARTITION BY m.security_type, m.month_start)
            AS market
    FROM month_ends m JOIN month_ends b
        ON b.security_type = m.security_type AND b.instrument_id = m.instrument_id
        AND b.month_start + INTERVAL 1 MONTH = m.month_start
    WHERE m.ref_price > 0 AND b.ref_price > 0
)
SELECT security_type, instrument_id, count(*) AS months,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(own, market) END AS alpha
FROM returns GROUP BY ALL HAVING months >= 6
"""

SORTED_BREAK_GAPS = f"""
WITH {MATCHED}
SELECT month_start, security_type, list_sort(list(abs(price_diff) / ref_price)) AS gaps
FROM matched WHERE price <> ref_price AND ref_price > 0 GROUP BY ALL
"""

EXACT_DISTINCT_HOLDINGS = f"""
SELECT period, count(*) AS positions, count(DISTINCT (financial_type, symbol)) AS instruments,
    count(DISTINCT (fund, financial_type, symbol)) AS holdings
FROM (
    SELECT *, unnest([strftime(datetime, '%Y-%m'), strftime(datetime, '%Y'), 'ALL']) AS period
    FROM ({_HELD_SECURITIES}))
GROUP BY period
"""

EXACT_INSTRUMENT_ROWS = f"SELECT financial_type, symbol, count(*) AS n FROM ({_HELD_SECURITIES}) GROUP BY ALL"

ALL_PORTFOLIO_SIMILARITIES = (
    f"WITH {PORTFOLIO_PAIRS} SELECT fund_a, fund_b, similarity FROM pairs"
)

# Baseline predictions: each holdout position's label and its fund's break rate before the cutoff.
FUND_RATE_PREDICTIONS = f"""
WITH {MATCHED}, labelled AS (
    SELECT position_id, fund, (price_diff <> 0)::INT AS label, datetime < DATE '2024-11-01' AS past
    FROM matched WHERE price_diff IS NOT NULL
)
SELECT position_id, label,
    coalesce(avg(label) FILTER (past) OVER (PARTITION BY fund), avg(label) FILTER (past) OVER ())
        AS probability
FROM labelled QUALIFY NOT past
"""

# Each instrument's unweighted mean reported price and reference price for January 2025.
MEAN_AND_TRUE_PRICES = f"""
WITH {FEED}
SELECT financial_type, symbol, avg(price) AS mean_price, any_value(ref_price) AS ref_price
FROM ({_HELD_SECURITIES}) LEFT JOIN month_ends
    ON security_type = financial_type AND instrument_id = symbol AND month_start = DATE '2025-01-01'
WHERE price > 0 AND date_trunc('month', datetime) = DATE '2025-01-01' GROUP BY ALL
"""

ASSET_MIX = f"""
SELECT fund, sum(size * (financial_type = 'Equities')::INT) / sum(size) AS equity_share,
    sum(size * (financial_type = 'Government Bond')::INT) / sum(size) AS bond_share,
    sum(size * (financial_type = 'CASH')::INT) / sum(size) AS cash_share
FROM (SELECT *, abs(market_value) AS size FROM funds_report)
WHERE {HAS_REPORT_KEY} AND ({IS_SECURITY} OR financial_type = 'CASH') GROUP BY fund HAVING sum(size) > 0
"""
