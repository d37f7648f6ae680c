"""DuckDB SQL equivalents of the data quality queries."""

from fundtally.queries.inputs_sql import HAS_REPORT_KEY, IS_SECURITY

VALIDATE_POSITIONS = f"""
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN fund IS NULL OR datetime IS NULL OR symbol IS NULL THEN 'missing_key' END,
        CASE WHEN ({IS_SECURITY} OR financial_type = 'CASH') IS NOT TRUE THEN 'unknown_type' END,
        CASE WHEN market_value IS NULL OR ({IS_SECURITY} AND price + quantity + realised_pl IS NULL)
            THEN 'missing_number' END,
        CASE WHEN abs(market_value - price * quantity) > 0.01 THEN 'value_mismatch' END,
        CASE WHEN isin <> symbol THEN 'isin_mismatch' END,
        CASE WHEN length(sedol) <> 7 THEN 'bad_sedol' END]) AS issue
    FROM funds_report)
WHERE issue IS NOT NULL
"""

MISSING_REPORTS = """
WITH reported AS (
    SELECT DISTINCT fund, date_trunc('month', datetime)::DATE AS month_start
    FROM funds_report WHERE datetime IS NOT NULL
), expected AS (
    SELECT upper(fund_name) AS fund,
        unnest((SELECT list(DISTINCT month_start) FROM reported)) AS month_start
    FROM fund_list
)
SELECT fund, month_start,
    CASE WHEN earliest IS NULL THEN 'never_reported' WHEN month_start < earliest THEN 'before_first'
        WHEN month_start > latest THEN 'after_last' ELSE 'gap' END AS reason
FROM (SELECT * FROM expected EXCEPT SELECT * FROM reported)
LEFT JOIN (
    SELECT fund, min(month_start) AS earliest, max(month_start) AS latest
    FROM reported GROUP BY fund) USING (fund)
"""

AUDIT_SAMPLE = f"""
SELECT id AS position_id, fund, date_trunc('month', datetime)::DATE AS month_start,
    greatest(count(*) OVER stratum / 3, 1) AS weight
FROM funds_report WHERE {IS_SECURITY} AND {HAS_REPORT_KEY}
WINDOW stratum AS (PARTITION BY fund, date_trunc('month', datetime))
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || id)) <= 3
"""

SECURITY_MASTER = rf"""
WITH cleaned AS (
    SELECT financial_type, symbol, fund, sedol, isin,
        nullif(upper(replace(trim(regexp_replace(
            regexp_replace(security_name, '^(POS-|HLD-|Z_)', ''), '[ \t\r\n\xA0]+', ' ', 'g'),
            ' '), chr(223), 'SS')), '') AS name
    FROM funds_report WHERE {IS_SECURITY} AND symbol IS NOT NULL
), counted AS (
    SELECT *, count(name) OVER (PARTITION BY financial_type, symbol, name) AS name_votes,
        count(sedol) OVER (PARTITION BY financial_type, symbol, sedol) AS sedol_votes,
        count(isin) OVER (PARTITION BY financial_type, symbol, isin) AS isin_votes
    FROM cleaned
)
SELECT financial_type, symbol, first(name ORDER BY name_votes DESC, name) AS name,
    first(sedol ORDER BY sedol_votes DESC, sedol) AS sedol,
    first(isin ORDER BY isin_votes DESC, isin) AS isin,
    count(DISTINCT name) AS name_variants, count(DISTINCT fund) AS funds
FROM counted GROUP BY financial_type, symbol
"""

LINK_BOND_IDENTIFIERS = """
WITH RECURSIVE codes AS (
    SELECT DISTINCT nullif(upper(trim(symbol, ' ')), '') AS symbol,
        nullif(upper(trim(isin, ' ')), '') AS isin, nullif(upper(trim(sedol, ' ')), '') AS sedol
    FROM funds_report WHERE financial_type = 'Government Bond' AND trim(symbol, ' ') <> ''
), mentions AS (
    SELECT symbol, 'ISIN' AS kind, symbol AS identifier FROM codes
    UNION SELECT symbol, 'ISIN', isin FROM codes WHERE isin IS NOT NULL
    UNION SELECT symbol, 'SEDOL', repeat('0', 7 - length(sedol)) || sedol
    FROM codes WHERE sedol IS NOT NULL
), reached AS (
    SELECT * FROM mentions
    UNION
    SELECT r.symbol, b.kind, b.identifier
    FROM reached r JOIN mentions a USING (kind, identifier) JOIN mentions b ON b.symbol = a.symbol
)
SELECT DISTINCT kind, identifier,
    min(identifier) FILTER (kind = 'ISIN') OVER (PARTITION BY symbol) AS bond_key,
    count(*) OVER (PARTITION BY symbol) AS bond_size
FROM reached
"""

MATCH_UNPRICED_EQUITIES = """
WITH names AS (
    SELECT symbol, regexp_replace(min_by(security_name, id), '^(POS-|HLD-|Z_)', '') AS name,
        symbol IN (SELECT symbol FROM equity_prices WHERE symbol IS NOT NULL) AS priced
    FROM funds_report
    WHERE financial_type = 'Equities' AND symbol IS NOT NULL AND security_name IS NOT NULL
    GROUP BY symbol
), words AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS size FROM (
        SELECT DISTINCT symbol, priced,
            lower(unnest(regexp_extract_all(name, '[A-Za-z0-9]+'))) AS word
        FROM names)
)
SELECT u.symbol, p.symbol AS suggested_symbol, count(*) / (u.size + p.size - count(*)) AS similarity
FROM words u JOIN words p USING (word) WHERE p.priced AND NOT u.priced
GROUP BY u.symbol, p.symbol, u.size, p.size HAVING similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY u.symbol ORDER BY similarity DESC, p.symbol) = 1
"""
