"""DuckDB SQL equivalents of the maintenance queries."""

from fundtally.queries.inputs_sql import VALUE_COLUMNS
from fundtally.schemas import POSITION_VALUES

_UPDATED = ", ".join(
    f"{name} := coalesce(e.new_values.{name}, r.state.{name})"
    for name in POSITION_VALUES.names
)

# Replay each position's edits in edit_id order with a recursive CTE.
EDITED = f"""
edits AS (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY edit_id) AS turn
    FROM (SELECT DISTINCT * FROM position_edits)
    WHERE position_id IS NOT NULL AND edit_kind IN ('insert', 'update', 'delete')
), replay AS (
    SELECT position_id AS id, 0::BIGINT AS turn, p.id IS NOT NULL AS present,
        struct_pack({VALUE_COLUMNS}) AS state
    FROM edits LEFT JOIN funds_report p ON p.id = position_id WHERE edits.turn = 1
    UNION ALL
    SELECT r.id, e.turn, edit_kind = 'insert' OR (edit_kind = 'update' AND present),
        CASE WHEN edit_kind = 'insert' AND NOT present THEN e.new_values
            WHEN edit_kind = 'update' AND present THEN struct_pack({_UPDATED})
            WHEN edit_kind <> 'delete' THEN r.state END
    FROM replay r JOIN edits e ON e.position_id = r.id AND e.turn = r.turn + 1
), edited AS (
    SELECT id, present, unnest(state)
    FROM (SELECT * FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY id))
)"""

INSERT_POSITIONS = """
SELECT * FROM funds_report
UNION ALL
SELECT position_id, unnest(new_values) FROM (
    SELECT * FROM position_edits
    WHERE edit_kind = 'insert' AND position_id IS NOT NULL
        AND position_id NOT IN (SELECT id FROM funds_report)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY edit_id) = 1)
"""

UPDATE_POSITIONS = """
SELECT * EXCLUDE (split) REPLACE (
    if(split, price / 2, price) AS price,
    if(split, quantity * 2, quantity) AS quantity,
    if(split, price * quantity, market_value) AS market_value)
FROM (
    SELECT *, financial_type = 'Equities' AND symbol = 'QUVANZ'
        AND datetime >= DATE '2024-07-01' AND price > 0 AS split
    FROM funds_report)
"""

DELETE_POSITIONS = """
SELECT * FROM funds_report
WHERE (fund = 'ORROWMERE' AND datetime < DATE '2024-07-01' AND financial_type <> 'CASH') IS NOT TRUE
"""

MERGE_POSITION_EDITS = f"""
WITH RECURSIVE {EDITED}
SELECT * FROM funds_report ANTI JOIN edited USING (id)
UNION ALL
SELECT * EXCLUDE (present) FROM edited WHERE present
"""

PREVIEW_REJECTED_EDITS = f"""
WITH RECURSIVE {EDITED}
SELECT edit_id, edited_at, edit_kind, position_id, if(present, 'id_taken', 'no_such_row') AS reason
FROM edits e JOIN replay r ON r.id = e.position_id AND r.turn = e.turn - 1
WHERE present = (edit_kind = 'insert')
UNION
SELECT edit_id, edited_at, edit_kind, position_id,
    if(position_id IS NULL, 'missing_id', 'unknown_kind')
FROM position_edits ANTI JOIN edits USING (edit_id)
"""

DEDUPLICATE_POSITIONS = f"""
SELECT min(id) AS id, {VALUE_COLUMNS}, count(*) AS copies FROM funds_report GROUP BY ALL
"""
