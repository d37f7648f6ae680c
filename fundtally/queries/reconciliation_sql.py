"""DuckDB SQL equivalents of the reconciliation queries."""

from fundtally.queries.inputs_sql import (
    FEED,
    HAS_REPORT_KEY,
    IS_SECURITY,
    MATCHED,
    TOTALS,
)
from fundtally.queries.loading_sql import LOADED

# Point-in-time lookup of each position's month-end quote at each cutoff in the "moments" CTE.
_KNOWN_QUOTES = """
known_ends AS (
    SELECT * FROM quotes JOIN moments ON received_at < known_until
    QUALIFY row_number() OVER (PARTITION BY moment, security_type, instrument_id, month_start
        ORDER BY ref_date DESC, ref_price DESC NULLS LAST) = 1
), known AS (
    SELECT id AS position_id, datetime, price, moment, known_until, ref_date, ref_price
    FROM funds_report JOIN known_ends
        ON security_type = financial_type AND instrument_id = symbol
        AND month_start = date_trunc('month', datetime)
    WHERE fund IS NOT NULL
)"""

_IN_FEED = """EXISTS (
    SELECT * FROM feed WHERE feed.security_type = financial_type AND feed.instrument_id = symbol)"""

RECONCILE_PRICES = f"""
WITH {MATCHED}
SELECT position_id, fund, security_type, security_name, instrument_id, ref_price,
    strftime(ref_date, '%Y-%b-%d') AS ref_datetime, price,
    strftime(datetime, '%Y-%b-%d') AS datetime, price_diff, '2025-06-01 08:00:00' AS last_updated
FROM matched
"""

EXPORT_RECONCILIATION_REPORTS = f"""
WITH {MATCHED}
SELECT fund, if(security_type = 'Equities', 'Equities', 'Bonds') AS asset_class, instrument_id,
    if(security_type = 'Equities', '[Equity]', '[Bond]') || fund || '_' || instrument_id
        || '_2025_06_01_080000' AS report_name,
    'Name: ' || coalesce(first(security_name ORDER BY datetime, id), 'None')
        || if(security_type = 'Equities', ' (Equity)', ' (Govt. Bond)') AS title,
    count(*) AS row_count, min(datetime) AS first_date, max(datetime) AS last_date
FROM matched GROUP BY fund, security_type, instrument_id
"""

READ_EXPORTED_REPORTS = f"""
SELECT fund, asset_class, instrument_id,
    row_number() OVER (PARTITION BY fund, asset_class, instrument_id
        ORDER BY strptime(datetime, '%Y-%b-%d'), position_id) AS line_no,
    report_name, title, security_type, security_name, ref_price, ref_datetime, price, datetime,
    price_diff, last_updated
FROM (
    SELECT *, if(security_type = 'Equities', 'Equities', 'Bonds') AS asset_class
    FROM ({RECONCILE_PRICES}))
JOIN ({EXPORT_RECONCILIATION_REPORTS}) USING (fund, asset_class, instrument_id)
"""

RUN_RECONCILIATION = f"""
WITH {MATCHED}, funds AS (
    SELECT fund,
        count(DISTINCT (financial_type, symbol)) FILTER ({IS_SECURITY}) AS instruments,
        count(DISTINCT (financial_type, symbol)) FILTER ({IS_SECURITY} AND NOT in_feed) AS unpriced,
        count(*) FILTER (is_matched) AS reconciled_rows
    FROM (
        SELECT *, {_IN_FEED} AS in_feed, id IN (SELECT position_id FROM matched) AS is_matched
        FROM funds_report WHERE fund IS NOT NULL)
    GROUP BY fund
)
SELECT *, if(unpriced = 0, 'Complete', 'Incomplete') AS status FROM (
    SELECT 'fund' AS scope, * FROM funds
    UNION ALL
    SELECT 'run', 'ALL', coalesce(sum(COLUMNS(* EXCLUDE (fund))), 0)::BIGINT FROM funds)
"""

MONTH_END_CLOSE = f"""
WITH {LOADED}, combined AS (
    SELECT * FROM funds_report UNION ALL BY NAME SELECT * FROM loaded
), {MATCHED.replace("funds_report", "combined")}, {TOTALS.replace("funds_report", "combined")}
SELECT datetime, funds, positions, loaded, coalesce(reconciled, 0) AS reconciled,
    coalesce(breaks, 0) AS breaks, fund AS top_fund, total_pl
FROM (
    SELECT datetime, count(DISTINCT fund) AS funds, count(*) AS positions,
        count(file_path) AS loaded
    FROM combined WHERE {HAS_REPORT_KEY} GROUP BY datetime)
LEFT JOIN (
    SELECT datetime, count(*) AS reconciled, count(*) FILTER (price_diff <> 0) AS breaks
    FROM matched GROUP BY datetime) USING (datetime)
LEFT JOIN (SELECT * FROM totals WHERE place = 1) USING (datetime)
"""

COMPARE_RECONCILIATION_RUNS = f"""
WITH {FEED}, moments (moment, known_until) AS (
    VALUES ('old', TIMESTAMPTZ '2025-02-01 00:00:00+00'), ('new', 'infinity')
), {_KNOWN_QUOTES}
SELECT n.position_id, if(o.ref_date IS NULL, 'new', 'revised') AS change,
    o.ref_date AS old_ref_date, o.ref_price AS old_ref_price,
    n.ref_date AS new_ref_date, n.ref_price AS new_ref_price
FROM known n LEFT JOIN known o ON o.position_id = n.position_id AND o.moment = 'old'
WHERE n.moment = 'new'
    AND (o.ref_date IS DISTINCT FROM n.ref_date OR o.ref_price IS DISTINCT FROM n.ref_price)
"""

RECONCILE_INCREMENTALLY = f"""
WITH {FEED}, moments (moment, known_until) AS (
    VALUES (1, TIMESTAMPTZ '2024-12-01 00:00:00+00'), (2, '2025-02-01 00:00:00+00'), (3, 'infinity')
), {_KNOWN_QUOTES}
SELECT position_id, ref_date, ref_price, price - ref_price AS price_diff,
    min(moment) OVER (PARTITION BY position_id, ref_date, ref_price) AS changed_in
FROM known WHERE moment = 3 OR epoch(datetime) < epoch(known_until)
QUALIFY moment = 3
"""

RECONCILE_ONE_FUND = f"""
WITH {MATCHED}
SELECT position_id, security_type, instrument_id,
    row_number() OVER (PARTITION BY security_type, instrument_id ORDER BY datetime, id) AS seq,
    datetime, price, ref_date, ref_price, price_diff
FROM matched WHERE fund = 'ORROWMERE'
"""

RECONCILE_AS_OF = f"""
WITH {FEED}, days AS (
    SELECT security_type, instrument_id, ref_date, max(ref_price) AS ref_price
    FROM quotes WHERE ref_price IS NOT NULL GROUP BY ALL
)
SELECT id AS position_id, ref_date, ref_price, (datetime - ref_date)::INT AS age_days,
    price - ref_price AS price_diff
FROM funds_report ASOF LEFT JOIN days
    ON security_type = financial_type AND instrument_id = symbol AND datetime >= ref_date
WHERE {IS_SECURITY} AND {HAS_REPORT_KEY} AND symbol IS NOT NULL
"""

UNMATCHED_POSITIONS = f"""
WITH {MATCHED}
SELECT id AS position_id, fund, financial_type, symbol, datetime,
    CASE WHEN fund IS NULL OR symbol IS NULL OR datetime IS NULL THEN 'missing_key'
        WHEN {_IN_FEED} THEN 'no_quote_in_month'
        ELSE 'not_in_feed' END AS reason
FROM funds_report WHERE {IS_SECURITY} AND id NOT IN (SELECT position_id FROM matched)
"""

REVALUE_FUNDS = f"""
WITH {MATCHED}
SELECT fund, datetime, count(*) AS positions, count(quantity * ref_price) AS revalued,
    coalesce(sum(market_value), 0) AS reported_value,
    coalesce(sum(coalesce(quantity * ref_price, market_value)), 0) AS reference_value
FROM funds_report LEFT JOIN (SELECT id, ref_price FROM matched) USING (id)
WHERE {HAS_REPORT_KEY} GROUP BY ALL
"""
