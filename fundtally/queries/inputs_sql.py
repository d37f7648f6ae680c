"""Common table expressions shared by the DuckDB reference queries."""

IS_SECURITY = "financial_type IN ('Equities', 'Government Bond')"
HAS_REPORT_KEY = "fund IS NOT NULL AND datetime IS NOT NULL"
VALUE_COLUMNS = """fund, financial_type, symbol, security_name, sedol, isin,
    price, quantity, realised_pl, market_value, datetime"""

FEED = r"""
feed AS (
    SELECT 'Equities' AS security_type, symbol AS instrument_id, datetime AS date_text,
        CASE WHEN regexp_full_match(datetime, '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(datetime, '%m/%d/%Y')::DATE END AS ref_date,
        price AS ref_price, received_at
    FROM equity_prices
    UNION ALL
    SELECT 'Government Bond', isin, datetime,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2}')
            THEN try_strptime(datetime, '%Y-%m-%d')::DATE END,
        price, received_at
    FROM bond_prices
), quotes AS (
    SELECT *, date_trunc('month', ref_date)::DATE AS month_start
    FROM feed WHERE instrument_id IS NOT NULL AND ref_date IS NOT NULL
), month_ends AS (
    SELECT security_type, instrument_id, month_start, ref_date, ref_price,
        count(*) OVER month AS quote_count
    FROM quotes
    WINDOW month AS (PARTITION BY security_type, instrument_id, month_start)
    QUALIFY row_number() OVER (month ORDER BY ref_date DESC, ref_price DESC NULLS LAST) = 1
)"""

MATCHED = f"""{FEED}, matched AS (
    SELECT id AS position_id, p.*, m.*, price - ref_price AS price_diff
    FROM funds_report p JOIN month_ends m
        ON security_type = financial_type AND instrument_id = symbol
        AND month_start = date_trunc('month', datetime)
    WHERE fund IS NOT NULL
)"""

TOTALS = f"""
equities AS (
    SELECT *, realised_pl::VARCHAR::DECIMAL(38, 10) AS exact_pl
    FROM funds_report WHERE financial_type = 'Equities' AND {HAS_REPORT_KEY}
), totals AS (
    SELECT datetime, fund, sum(exact_pl) AS exact_total,
        round(exact_total, 2)::DOUBLE AS total_pl,
        count(*) OVER day AS competitors,
        row_number() OVER (day ORDER BY exact_total DESC NULLS LAST, fund) AS place,
        row_number() OVER (day ORDER BY exact_total NULLS LAST, fund DESC) AS rank
    FROM equities GROUP BY datetime, fund
    WINDOW day AS (PARTITION BY datetime)
)"""

RULES = """
rules AS (
    SELECT * FROM dependency_rule
    WHERE unit_nbr IS NOT NULL AND step_dep_id IS NOT NULL AND step_seq_id <> 0
), links AS (
    SELECT DISTINCT unit_nbr, step_seq_id, step_dep_id FROM rules
), steps AS (
    SELECT DISTINCT unit_nbr, step_seq_id FROM rules
)"""

PARENTS_DONE = f"""{RULES}, parents_done AS (
    SELECT * FROM links LEFT JOIN (
        SELECT unit_nbr, step_seq_id AS step_dep_id, min(finished_at) AS done_at
        FROM step_runs WHERE outcome = 'done' GROUP BY ALL
    ) USING (unit_nbr, step_dep_id)
    WHERE step_dep_id <> 0
)"""
