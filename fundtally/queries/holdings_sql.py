"""DuckDB reference SQL for the holdings queries."""

from fundtally.queries.inputs_sql import FEED, HAS_REPORT_KEY, IS_SECURITY

# All fund pairs that share an instrument. Each pair appears as both (a, b) and (b, a).
PORTFOLIO_PAIRS = f"""
portfolios AS (
    SELECT fund, financial_type, symbol, count(*) OVER (PARTITION BY fund) AS size
    FROM (
        SELECT * FROM funds_report WHERE {HAS_REPORT_KEY}
        QUALIFY datetime = max(datetime) OVER (PARTITION BY fund))
    WHERE {IS_SECURITY} AND symbol IS NOT NULL GROUP BY fund, financial_type, symbol
), pairs AS (
    SELECT a.fund AS fund_a, b.fund AS fund_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM portfolios a JOIN portfolios b USING (financial_type, symbol)
    WHERE a.fund <> b.fund GROUP BY a.fund, b.fund, a.size, b.size
)"""

FUND_DIRECTORY = """
SELECT fund, row_number() OVER (ORDER BY fund) AS fund_no, count(*) AS positions,
    count(DISTINCT datetime) AS reports, min(datetime) AS first_date, max(datetime) AS last_date,
    fund IN (SELECT upper(fund_name) FROM fund_list) AS listed
FROM funds_report WHERE fund IS NOT NULL GROUP BY fund
"""

FUND_INSTRUMENTS = f"""
SELECT fund, financial_type, symbol,
    row_number() OVER (PARTITION BY fund, financial_type ORDER BY symbol) AS instrument_no,
    min(datetime) AS first_date, max(datetime) AS last_date
FROM funds_report WHERE {IS_SECURITY} AND fund IS NOT NULL AND symbol IS NOT NULL
GROUP BY fund, financial_type, symbol
"""

ASSET_ALLOCATION = f"""
WITH classes AS (
    SELECT fund, datetime,
        coalesce(sum(market_value) FILTER (financial_type = 'Equities'), 0) AS equity_value,
        coalesce(sum(market_value) FILTER (financial_type = 'Government Bond'), 0) AS bond_value,
        coalesce(sum(market_value) FILTER (financial_type = 'CASH'), 0) AS cash_value,
        coalesce(sum(market_value) FILTER (
            ({IS_SECURITY} OR financial_type = 'CASH') IS NOT TRUE), 0) AS other_value
    FROM funds_report WHERE {HAS_REPORT_KEY} GROUP BY ALL
), weights AS (
    SELECT fund, datetime, sum(abs(market_value)) AS size,
        size / sum(size) OVER (PARTITION BY fund, datetime) AS weight
    FROM funds_report WHERE {IS_SECURITY} AND symbol IS NOT NULL
    GROUP BY fund, datetime, financial_type, symbol HAVING size > 0
)
SELECT * FROM classes LEFT JOIN (
    SELECT fund, datetime, max(weight) AS top_weight, sum(weight * weight) AS concentration
    FROM weights GROUP BY ALL) USING (fund, datetime)
"""

HOLDING_CHANGES = f"""
WITH reports AS (
    SELECT fund, datetime, lag(datetime) OVER (PARTITION BY fund ORDER BY datetime) AS previous_date
    FROM funds_report WHERE {HAS_REPORT_KEY} GROUP BY fund, datetime QUALIFY previous_date IS NOT NULL
), holdings AS (
    SELECT fund, datetime, financial_type, symbol, coalesce(sum(quantity), 0) AS quantity
    FROM funds_report WHERE {IS_SECURITY} AND symbol IS NOT NULL GROUP BY ALL
), later AS (
    SELECT * FROM reports JOIN holdings USING (fund, datetime)
), earlier AS (
    SELECT r.*, financial_type, symbol, quantity
    FROM reports r JOIN holdings h ON h.fund = r.fund AND h.datetime = r.previous_date
)
SELECT fund, datetime, financial_type, symbol, previous_date,
    CASE WHEN e.quantity IS NULL THEN 'opened' WHEN l.quantity IS NULL THEN 'closed'
        WHEN l.quantity > e.quantity THEN 'increased' ELSE 'reduced' END AS change,
    e.quantity AS old_quantity, l.quantity AS new_quantity
FROM earlier e FULL JOIN later l USING (fund, datetime, previous_date, financial_type, symbol)
WHERE (abs(l.quantity - e.quantity) <= 0.001) IS NOT TRUE
"""

INSTRUMENT_EXPOSURE = f"""
SELECT month_start, financial_type, symbol, count(DISTINCT fund) AS funds,
    coalesce(sum(quantity), 0) AS quantity, coalesce(sum(market_value), 0) AS market_value,
    first(fund ORDER BY market_value DESC NULLS LAST, fund) AS largest_fund
FROM (
    SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM funds_report
    WHERE {HAS_REPORT_KEY} QUALIFY datetime = max(datetime) OVER (PARTITION BY fund, month_start))
WHERE {IS_SECURITY} AND symbol IS NOT NULL GROUP BY ALL
"""

FUND_OVERLAP = f"""
WITH {PORTFOLIO_PAIRS}
SELECT * FROM pairs WHERE fund_a < fund_b AND shared >= 5 AND similarity >= 0.5
"""

DAILY_FUND_VALUES = f"""
WITH {FEED}, day_prices AS (
    SELECT security_type, instrument_id, ref_date, max(ref_price) AS ref_price
    FROM quotes WHERE ref_price IS NOT NULL GROUP BY ALL
), reports AS (
    SELECT fund, datetime, least(last_day(datetime + INTERVAL 1 MONTH),
        lead(datetime) OVER (PARTITION BY fund ORDER BY datetime) - 1) AS last_date
    FROM funds_report WHERE {HAS_REPORT_KEY} GROUP BY fund, datetime
), held_days AS (
    SELECT *, unnest(generate_series(datetime, last_date, INTERVAL 1 DAY))::DATE AS value_date
    FROM reports JOIN funds_report USING (fund, datetime)
)
SELECT fund, value_date, datetime AS report_date, count(quantity * ref_price) AS priced,
    count(*) - count(quantity * ref_price) AS unpriced,
    sum(coalesce(quantity * ref_price, market_value, 0)) AS fund_value
FROM held_days ASOF LEFT JOIN day_prices
    ON security_type = financial_type AND instrument_id = symbol AND value_date >= ref_date
WHERE isodow(value_date) <= 5 GROUP BY ALL
"""

EXPLAIN_VALUE_CHANGES = f"""
WITH lines AS (
    SELECT *, coalesce(market_value, 0)::VARCHAR::DECIMAL(37, 10) AS amount,
        CASE WHEN {IS_SECURITY} AND symbol IS NOT NULL THEN 'held'
            WHEN financial_type = 'CASH' THEN 'cash' ELSE 'other' END AS part
    FROM funds_report WHERE {HAS_REPORT_KEY}
), reports AS (
    SELECT fund, datetime, lag(datetime) OVER (PARTITION BY fund ORDER BY datetime) AS before,
        sum(amount) AS total, sum(if(part = 'held', amount, 0)) AS held,
        sum(if(part = 'cash', amount, 0)) AS cash, sum(if(part = 'other', amount, 0)) AS other
    FROM lines GROUP BY fund, datetime
), holdings AS (
    SELECT fund, datetime, financial_type, symbol, max(price)::VARCHAR::DECIMAL(37, 10) AS price,
        sum(quantity::VARCHAR::DECIMAL(38, 10))::VARCHAR::DOUBLE AS quantity
    FROM lines WHERE part = 'held' GROUP BY ALL
), moves AS (
    SELECT r.fund, r.datetime,
        sum((e.quantity * (l.price - e.price)::VARCHAR::DOUBLE)::VARCHAR::DECIMAL(38, 10)) AS moved
    FROM reports r JOIN holdings l USING (fund, datetime) JOIN holdings e
        ON e.fund = r.fund AND e.datetime = r.before
        AND e.financial_type = l.financial_type AND e.symbol = l.symbol
    GROUP BY ALL
)
SELECT l.fund, l.datetime, l.before AS previous_date,
    round(l.total - e.total, 2)::DOUBLE AS value_change,
    round(coalesce(moved, 0), 2)::DOUBLE AS price_effect,
    round(l.held - e.held - coalesce(moved, 0), 2)::DOUBLE AS trade_effect,
    round(l.cash - e.cash, 2)::DOUBLE AS cash_effect,
    round(l.other - e.other, 2)::DOUBLE AS other_effect
FROM reports l LEFT JOIN moves USING (fund, datetime)
JOIN reports e ON e.fund = l.fund AND e.datetime = l.before
"""
