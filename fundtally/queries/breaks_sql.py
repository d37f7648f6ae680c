"""DuckDB reference SQL for the price break queries."""

from fundtally.queries.inputs_sql import HAS_REPORT_KEY, IS_SECURITY, MATCHED

LARGEST_BREAKS = f"""
WITH {MATCHED}
SELECT month_start, security_type,
    row_number() OVER (PARTITION BY month_start, security_type
        ORDER BY abs(price_diff * quantity) DESC, id) AS place,
    position_id, fund, instrument_id, price_diff, price_diff * quantity AS impact
FROM matched WHERE price <> ref_price AND quantity IS NOT NULL
QUALIFY place <= 20
"""

BREAK_SUMMARY = f"""
WITH {MATCHED}
SELECT (3 - grouping(f) - grouping(t) - grouping(m))::INT AS depth, coalesce(f, 'ALL') AS fund,
    coalesce(t, 'ALL') AS security_type, coalesce(m, 'ALL') AS month, count(*) AS matched,
    count(*) FILTER (price_diff <> 0) AS breaks, count(*) - count(price_diff) AS unknown,
    coalesce(sum(abs(price_diff * quantity)), 0) AS gross_impact
FROM (
    SELECT fund AS f, security_type AS t, strftime(datetime, '%Y-%m') AS m, price_diff, quantity
    FROM matched)
GROUP BY ROLLUP (f, t, m)
"""

PERSISTENT_BREAKS = f"""
WITH {MATCHED}, runs AS (
    SELECT *, 12 * year(datetime) + month(datetime) - dense_rank() OVER (
        PARTITION BY fund, security_type, instrument_id ORDER BY month_start) AS run
    FROM matched WHERE price <> ref_price
)
SELECT fund, security_type, instrument_id, min(month_start) AS first_month,
    max(month_start) AS last_month, count(DISTINCT month_start) AS months,
    max(abs(price_diff)) AS max_abs_diff
FROM runs GROUP BY fund, security_type, instrument_id, run HAVING months >= 3
"""

TRACE_STALE_BREAKS = f"""
WITH {MATCHED}
SELECT *, CASE WHEN stale_date < ref_date THEN 'stale'
    WHEN stale_date = ref_date THEN 'other_quote' ELSE 'unexplained' END AS cause
FROM (
    SELECT position_id, price, m.ref_price, m.ref_date, max(q.ref_date) AS stale_date
    FROM matched m LEFT JOIN quotes q
        ON q.security_type = m.security_type AND q.instrument_id = m.instrument_id
        AND q.ref_price = price AND q.ref_date BETWEEN m.ref_date - 60 AND m.ref_date
    WHERE price <> m.ref_price GROUP BY ALL)
"""

CROSS_FUND_PRICES = f"""
WITH votes AS (
    SELECT financial_type, symbol, datetime, fund, max(price) AS vote FROM funds_report
    WHERE {IS_SECURITY} AND {HAS_REPORT_KEY} AND symbol IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), ballots AS (
    SELECT financial_type, symbol, datetime, list(vote ORDER BY vote) AS votes,
        list(vote ORDER BY vote)[(count(*) + 1) // 2] AS median_price
    FROM votes GROUP BY ALL HAVING count(*) >= 2
)
SELECT financial_type, symbol, datetime, len(votes) AS funds, votes[1] AS min_price, median_price,
    votes[-1] AS max_price, len([vote FOR vote IN votes IF vote <> median_price]) AS dissenters
FROM ballots
"""
