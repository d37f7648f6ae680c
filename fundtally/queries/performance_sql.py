"""DuckDB SQL equivalents of the ranking queries."""

from fundtally.queries.inputs_sql import HAS_REPORT_KEY, TOTALS

TOP_FUND_MONTHLY = f"""
WITH {TOTALS} SELECT competitors AS rank, datetime, fund, total_pl FROM totals WHERE place = 1
"""

FUND_WIN_COUNTS = f"""
WITH {TOTALS}
SELECT fund, count(*) AS ranking, min(datetime) AS first_win, max(datetime) AS last_win
FROM totals WHERE place = 1 GROUP BY fund
"""

TOP_FUND_ALL_TIME = f"""
SELECT fund, ranking FROM ({FUND_WIN_COUNTS}) ORDER BY ranking DESC, fund LIMIT 1
"""

FUND_MONTHLY_PL = f"""
WITH {TOTALS}
SELECT datetime, row_number() OVER (PARTITION BY datetime ORDER BY fund) AS fund_no, fund, total_pl
FROM totals
"""

RANK_FUNDS_MONTHLY = f"""
WITH {TOTALS}
SELECT datetime, fund, strftime(datetime, '%m-%Y') AS month_year, rank, total_pl FROM totals
"""

FUND_AT_RANK = (
    f"WITH {TOTALS} SELECT rank, datetime, fund, total_pl FROM totals WHERE rank = 10"
)

NUMBER_HOLDINGS = f"""
WITH {TOTALS}
SELECT id, fund, symbol, datetime, strftime(datetime, '%m-%Y') AS month_year, realised_pl,
    row_number() OVER (PARTITION BY month_year, fund ORDER BY id) AS holding_no
FROM equities
"""

CUMULATIVE_FUND_PL = f"""
WITH {TOTALS}, months AS (
    SELECT fund, date_trunc('month', datetime)::DATE AS month_start,
        coalesce(sum(exact_pl), 0) AS pl,
        sum(pl) OVER (PARTITION BY fund ORDER BY month_start) AS running
    FROM equities GROUP BY fund, month_start
)
SELECT fund, month_start, round(pl, 2)::DOUBLE AS month_pl,
    round(running, 2)::DOUBLE AS cumulative_pl,
    round(max(running) OVER (PARTITION BY fund ORDER BY month_start) - running, 2)::DOUBLE
        AS drawdown,
    row_number() OVER (PARTITION BY month_start ORDER BY pl DESC, fund) = 1 AS is_best
FROM months
"""

FUND_MONTHLY_RETURNS = f"""
WITH months AS (
    SELECT fund, date_trunc('month', datetime)::DATE AS month_start,
        coalesce(sum(market_value), 0) AS value, coalesce(sum(realised_pl), 0) AS pl
    FROM funds_report WHERE {HAS_REPORT_KEY} GROUP BY fund, datetime
    QUALIFY datetime = max(datetime) OVER (PARTITION BY fund, month_start)
)
SELECT m.fund, m.month_start, b.value AS start_value, m.value AS end_value, m.pl AS realised_pl,
    CASE WHEN b.value > 0 THEN m.pl / b.value END AS realised_return,
    CASE WHEN b.value > 0 THEN m.value / b.value END AS growth
FROM months m
LEFT JOIN months b ON b.fund = m.fund AND b.month_start + INTERVAL 1 MONTH = m.month_start
"""

PL_CONTRIBUTORS = f"""
WITH {TOTALS}, symbols AS (
    SELECT fund, datetime, symbol, sum(exact_pl) AS pl FROM equities
    WHERE symbol IS NOT NULL GROUP BY ALL HAVING pl <> 0
)
SELECT fund, datetime, if(pl > 0, 'gain', 'loss') AS side,
    row_number() OVER (PARTITION BY fund, datetime, side ORDER BY abs(pl) DESC, symbol) AS place,
    symbol, round(pl, 2)::DOUBLE AS total_pl
FROM symbols QUALIFY place <= 3
"""
