"""DuckDB SQL equivalents of the loading queries."""

from fundtally.queries.inputs_sql import VALUE_COLUMNS

FILE_NAMES = r"""
names AS (
    SELECT file_path, modified_at, regexp_extract(file_path, '[^/]*$') AS base_name,
        regexp_extract_all(base_name, '[0-9]+') AS runs,
        list_sort([try_cast(run AS BIGINT) FOR run IN runs]) AS numbers,
        CASE WHEN len(runs) = 1 AND len(runs[1]) = 8
                THEN try_cast(runs[1][:4] || '-' || runs[1][5:6] || '-' || runs[1][7:] AS DATE)
            WHEN len(runs) = 3 AND numbers[3] BETWEEN 1000 AND 9999
                THEN try_cast(numbers[3] || '-' || numbers[1] || '-' || numbers[2] AS DATE)
        END AS report_date
    FROM report_files
), routes AS (
    SELECT DISTINCT file_path, upper(fund_name) AS fund
    FROM names JOIN fund_list ON contains(upper(base_name), upper(fund_name))
)"""

FILE_CELLS = r"""
file_lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT file_path, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM report_files)
), file_cells AS (
    SELECT file_path, record_no, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM file_lines
), headers AS (
    SELECT file_path, cells AS header FROM file_cells
    WHERE record_no = 0 AND list_unique(cells) = len(cells) AND list_has_all(
        ['FINANCIAL TYPE', 'SYMBOL', 'SECURITY NAME', 'SEDOL', 'ISIN',
         'PRICE', 'QUANTITY', 'REALISED P/L', 'MARKET VALUE'], cells)
), records AS (
    SELECT file_path, record_no, len(cells) > len(header) AS too_long,
        map(header, [nullif(cells[i], '') FOR i IN range(1, len(header) + 1)]) AS cell
    FROM file_cells JOIN headers USING (file_path) WHERE record_no > 0
), faults AS (
    SELECT file_path, record_no, '*' AS column_name, 'too_long' AS problem, NULL::VARCHAR AS cell
    FROM records WHERE too_long
    UNION ALL
    SELECT file_path, record_no, name, 'not_a_number', cell[name]
    FROM (SELECT *, unnest(['PRICE', 'QUANTITY', 'REALISED P/L', 'MARKET VALUE']) AS name
          FROM records WHERE NOT too_long)
    WHERE NOT regexp_full_match(cell[name], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)"""

LOADED = f"""{FILE_NAMES}, {FILE_CELLS}, verdicts AS (
    SELECT file_path, modified_at, report_date,
        CASE WHEN file_path NOT IN (SELECT file_path FROM routes) THEN 'no_fund'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN file_path NOT IN (SELECT file_path FROM headers) THEN 'bad_header'
            WHEN file_path IN (SELECT file_path FROM faults) THEN 'bad_record'
            ELSE 'ok' END AS status
    FROM names
), loaded AS (
    SELECT fund, cell['FINANCIAL TYPE'] AS financial_type, cell['SYMBOL'] AS symbol,
        cell['SECURITY NAME'] AS security_name, cell['SEDOL'] AS sedol, cell['ISIN'] AS isin,
        try_cast(cell['PRICE'] AS DOUBLE) AS price,
        try_cast(cell['QUANTITY'] AS DOUBLE) AS quantity,
        try_cast(cell['REALISED P/L'] AS DOUBLE) AS realised_pl,
        try_cast(cell['MARKET VALUE'] AS DOUBLE) AS market_value,
        report_date AS datetime, file_path, modified_at
    FROM records JOIN verdicts USING (file_path) JOIN routes USING (file_path)
    WHERE status = 'ok'
)"""

_RESTATED = f"""{LOADED}, restated AS (
    SELECT * FROM loaded
    QUALIFY rank() OVER (PARTITION BY fund, datetime ORDER BY modified_at DESC, file_path DESC) = 1
)"""

LOAD_FUND_REPORTS = f"WITH {LOADED} SELECT {VALUE_COLUMNS} FROM loaded"

SET_UP_TABLES = f"""
WITH {LOADED}
SELECT 'funds_report' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
    coalesce(sum(11 - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT {VALUE_COLUMNS} FROM loaded))
UNION ALL
SELECT 'prog_name', count(*), count(DISTINCT id),
    3 * count(*) - count(unit_nbr) - count(step_seq_id) - count(step_prog_name)
FROM prog_name
UNION ALL
SELECT 'dependency_rule', count(*), count(DISTINCT id),
    4 * count(*) - count(unit_nbr) - count(rule_id) - count(step_seq_id) - count(step_dep_id)
FROM dependency_rule
UNION ALL
SELECT 'price_difference', 0, 0, 0
"""

MERGE_RESTATED_REPORTS = f"""
WITH {_RESTATED}
SELECT {VALUE_COLUMNS}, file_path AS source_file FROM restated
UNION ALL
SELECT {VALUE_COLUMNS}, NULL FROM funds_report ANTI JOIN restated USING (fund, datetime)
"""

AUDIT_REPORT_FILES = f"""
WITH {LOADED}
SELECT file_path,
    (SELECT string_agg(fund, '|' ORDER BY fund) FROM routes r WHERE r.file_path = v.file_path)
        AS funds,
    report_date,
    (SELECT count(*) FROM file_lines l WHERE l.file_path = v.file_path AND record_no > 0)
        AS record_count,
    status
FROM verdicts v
"""

BAD_REPORT_RECORDS = f"WITH {FILE_CELLS} SELECT * FROM faults"

RESTATEMENT_CHANGES = f"""
WITH {_RESTATED}
SELECT {VALUE_COLUMNS}, count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS file_count
FROM (
    SELECT {VALUE_COLUMNS}, true AS is_stored FROM funds_report SEMI JOIN restated USING (fund, datetime)
    UNION ALL
    SELECT {VALUE_COLUMNS}, false FROM restated SEMI JOIN funds_report USING (fund, datetime))
GROUP BY ALL HAVING stored_count <> file_count
"""

REPORT_DELIVERY_DELAYS = f"""
WITH {LOADED}
SELECT fund, report_date AS datetime, count(*) AS files,
    count(*) FILTER (status <> 'ok') AS rejected,
    min(arrived_on) FILTER (has_rows) AS usable_on, (usable_on - report_date)::INT AS delay_days
FROM (
    SELECT *, make_timestamp(epoch_us(modified_at))::DATE AS arrived_on,
        file_path IN (SELECT file_path FROM loaded) AS has_rows
    FROM verdicts JOIN routes USING (file_path))
WHERE report_date IS NOT NULL GROUP BY fund, report_date
"""
