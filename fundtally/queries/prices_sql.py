"""DuckDB SQL equivalents of the price queries."""

from fundtally.queries.inputs_sql import FEED

LOAD_REFERENCE_PRICES = f"""
WITH {FEED}
SELECT security_type, instrument_id, ref_date, max(ref_price) AS ref_price, count(*) AS quote_count
FROM quotes GROUP BY ALL
"""

QUARANTINED_QUOTES = f"""
WITH {FEED}
SELECT *, if(instrument_id IS NULL, 'missing_key', 'unreadable_date') AS reason
FROM feed WHERE instrument_id IS NULL OR ref_date IS NULL
"""

MONTH_END_PRICES = f"""
WITH {FEED}
SELECT security_type, instrument_id, year(ref_date)::INT AS year, month(ref_date)::INT AS month,
    ref_date, ref_price
FROM month_ends
"""

PRICE_FEED_QUALITY = f"""
WITH {FEED}
SELECT security_type, instrument_id, count(*) AS row_count,
    count(*) - count(ref_date) AS bad_dates,
    count(*) FILTER (ref_price IS NULL OR ref_price <= 0) AS bad_prices,
    count(DISTINCT ref_date) FILTER (prices > 1) AS conflict_days,
    min(ref_date) AS first_date, max(ref_date) AS last_date,
    coalesce(date_diff('month', first_date, last_date) + 1
        - count(DISTINCT date_trunc('month', ref_date)), 0) AS missing_months
FROM (
    SELECT *, count(DISTINCT ref_price) OVER (PARTITION BY security_type, instrument_id, ref_date)
        AS prices
    FROM feed WHERE instrument_id IS NOT NULL)
GROUP BY security_type, instrument_id
"""

STALE_PRICE_RUNS = f"""
WITH {FEED}, series AS (
    SELECT security_type, instrument_id, ref_date, max(ref_price) AS price,
        row_number() OVER (PARTITION BY security_type, instrument_id ORDER BY ref_date)
        - row_number() OVER (PARTITION BY security_type, instrument_id, price ORDER BY ref_date)
            AS run
    FROM quotes WHERE ref_price IS NOT NULL GROUP BY security_type, instrument_id, ref_date
)
SELECT security_type, instrument_id, min(ref_date) AS start_date, max(ref_date) AS end_date, price,
    count(*) AS quoted_days
FROM series GROUP BY security_type, instrument_id, price, run HAVING quoted_days >= 5
"""

PRICE_JUMPS = f"""
WITH {FEED}, series AS (
    SELECT security_type, instrument_id, ref_date, max(ref_price) AS price,
        lag(ref_date) OVER days AS previous_date, lag(price) OVER days AS previous_price
    FROM quotes WHERE ref_price > 0 GROUP BY security_type, instrument_id, ref_date
    WINDOW days AS (PARTITION BY security_type, instrument_id ORDER BY ref_date)
)
SELECT *, price / previous_price - 1 AS change FROM series WHERE abs(change) > 0.25
"""

INSTRUMENT_HISTORY = f"""
WITH {FEED}, series AS (
    SELECT datetime AS price_date, 'position' AS source, id AS position_id, fund, price
    FROM funds_report WHERE symbol = 'QUVANZ' AND datetime IS NOT NULL
    UNION ALL
    SELECT ref_date, 'quote', NULL, NULL, ref_price
    FROM quotes WHERE security_type = 'Equities' AND instrument_id = 'QUVANZ'
)
SELECT row_number() OVER (ORDER BY price_date, source DESC, position_id, price NULLS FIRST) AS seq,
    *
FROM series
"""
