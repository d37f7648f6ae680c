"""DuckDB reference SQL for the dependency queries."""

from fundtally.queries.inputs_sql import PARENTS_DONE, RULES

_NAMES = """
names AS (
    SELECT unit_nbr, step_seq_id, first(step_prog_name ORDER BY id DESC) AS step_prog_name
    FROM prog_name GROUP BY ALL
)"""

# Given the edges in a "graph" CTE, compute the transitive closure and the runnable steps.
_CLOSURE = """
closure AS (
    SELECT unit_nbr, step_seq_id, step_dep_id AS ancestor FROM graph WHERE step_dep_id <> 0
    UNION
    SELECT c.unit_nbr, c.step_seq_id, g.step_dep_id
    FROM closure c JOIN graph g ON g.unit_nbr = c.unit_nbr AND g.step_seq_id = c.ancestor
    WHERE g.step_dep_id <> 0
), acyclic AS (
    SELECT unit_nbr, step_seq_id AS ancestor FROM graph
    EXCEPT SELECT unit_nbr, ancestor FROM closure WHERE ancestor = step_seq_id
), runnable AS (
    SELECT * FROM graph ANTI JOIN (
        SELECT * FROM closure ANTI JOIN acyclic USING (unit_nbr, ancestor)
    ) USING (unit_nbr, step_seq_id)
)"""

_WHOLE_GRAPH = f"{RULES}, graph AS (SELECT * FROM links), {_CLOSURE}"

_DEPTHS = """
walks AS (
    SELECT unit_nbr, step_seq_id, 1::BIGINT AS depth FROM runnable WHERE step_dep_id = 0
    UNION
    SELECT r.unit_nbr, r.step_seq_id, depth + 1
    FROM walks w JOIN runnable r ON r.unit_nbr = w.unit_nbr AND r.step_dep_id = w.step_seq_id
), depths AS (
    SELECT unit_nbr, step_seq_id, max(depth) AS depth
    FROM graph LEFT JOIN walks USING (unit_nbr, step_seq_id) GROUP BY ALL
)"""

DEPENDENCY_LISTING = f"""
WITH {RULES}, {_NAMES}
SELECT id, unit_nbr, row_number() OVER (PARTITION BY unit_nbr ORDER BY step_dep_id, id) AS line_no,
    rule_id, step_seq_id, step_dep_id, step_prog_name,
    'RULE ID (' || rule_id || '): ' || step_prog_name || ' (' || step_seq_id || ') -> '
        || step_dep_id AS line
FROM rules LEFT JOIN names USING (unit_nbr, step_seq_id)
"""

DEPENDENCY_LEVELS = f"""
WITH RECURSIVE {_WHOLE_GRAPH}, {_DEPTHS}, {_NAMES}
SELECT unit_nbr, step_seq_id, step_prog_name, depth AS level
FROM depths LEFT JOIN names USING (unit_nbr, step_seq_id)
"""

STEP_DEPENDENTS = f"""
WITH {RULES}
SELECT unit_nbr, step_dep_id, count(*) AS rule_count, count(DISTINCT step_seq_id) AS step_count,
    string_agg(concat(rule_id, ':', step_seq_id), ',' ORDER BY id) AS dependents
FROM rules GROUP BY ALL
"""

VALIDATE_DEPENDENCIES = f"""
WITH {RULES}, entries AS (
    SELECT * FROM prog_name WHERE unit_nbr IS NOT NULL AND step_seq_id IS NOT NULL
)
SELECT unit_nbr, step_seq_id, 'unnamed' AS issue FROM steps
ANTI JOIN (SELECT * FROM entries WHERE step_prog_name IS NOT NULL) USING (unit_nbr, step_seq_id)
UNION
SELECT unit_nbr, step_seq_id, 'conflicting_names' FROM entries
GROUP BY unit_nbr, step_seq_id HAVING count(DISTINCT step_prog_name) > 1
UNION
SELECT unit_nbr, step_seq_id, 'no_rule' FROM entries ANTI JOIN steps USING (unit_nbr, step_seq_id)
UNION
SELECT l.unit_nbr, l.step_seq_id, 'missing_parent'
FROM links l ANTI JOIN steps s ON s.unit_nbr = l.unit_nbr AND s.step_seq_id = l.step_dep_id
WHERE step_dep_id <> 0
UNION
SELECT unit_nbr, step_seq_id, 'self_dependency' FROM links WHERE step_dep_id = step_seq_id
UNION
SELECT unit_nbr, step_seq_id, 'repeated_rule' FROM rules
GROUP BY unit_nbr, step_seq_id, step_dep_id HAVING count(*) > 1
"""

DEPENDENCY_CYCLES = f"""
WITH RECURSIVE {_WHOLE_GRAPH}
SELECT a.unit_nbr, a.step_seq_id, min(a.ancestor) AS cycle_id, count(*) AS cycle_size
FROM closure a JOIN closure b
    ON b.unit_nbr = a.unit_nbr AND b.step_seq_id = a.ancestor AND b.ancestor = a.step_seq_id
GROUP BY ALL
"""

STEP_IMPACT = f"""
WITH RECURSIVE {_WHOLE_GRAPH}, needs AS (
    SELECT c.* FROM closure c JOIN steps s ON s.unit_nbr = c.unit_nbr AND s.step_seq_id = ancestor
    WHERE ancestor <> c.step_seq_id
)
SELECT unit_nbr, step_seq_id,
    (SELECT count(*) FROM needs n WHERE n.unit_nbr = s.unit_nbr AND n.step_seq_id = s.step_seq_id)
        AS upstream,
    (SELECT count(*) FROM needs n WHERE n.unit_nbr = s.unit_nbr AND n.ancestor = s.step_seq_id)
        AS downstream
FROM steps s
"""

REDUNDANT_RULES = f"""
WITH RECURSIVE {_WHOLE_GRAPH}
SELECT l.unit_nbr, l.step_seq_id, l.step_dep_id, min(other.step_dep_id) AS via_step
FROM links l
JOIN links other ON other.unit_nbr = l.unit_nbr AND other.step_seq_id = l.step_seq_id
JOIN closure c
    ON c.unit_nbr = l.unit_nbr AND c.step_seq_id = other.step_dep_id AND ancestor = l.step_dep_id
WHERE l.unit_nbr NOT IN (SELECT unit_nbr FROM closure WHERE ancestor = step_seq_id)
GROUP BY ALL
"""

RESUME_PLAN = f"""
WITH RECURSIVE {RULES}, done AS (
    SELECT DISTINCT unit_nbr, step_seq_id FROM step_runs WHERE outcome = 'done'
), graph AS (
    SELECT l.unit_nbr, l.step_seq_id, if(d.unit_nbr IS NULL, step_dep_id, 0) AS step_dep_id
    FROM (SELECT * FROM links ANTI JOIN done USING (unit_nbr, step_seq_id)) l
    LEFT JOIN done d ON d.unit_nbr = l.unit_nbr AND d.step_seq_id = l.step_dep_id
), {_CLOSURE}, {_DEPTHS}
SELECT unit_nbr, step_seq_id, depth AS wave,
    CASE WHEN depth = 1 THEN 'ready' WHEN depth > 1 THEN 'waiting' ELSE 'blocked' END AS state,
    (SELECT count(DISTINCT attempt_id) FROM step_runs r
     WHERE r.unit_nbr = d.unit_nbr AND r.step_seq_id = d.step_seq_id AND outcome = 'failed')
        AS failures
FROM depths d
"""

CRITICAL_PATH = f"""
WITH RECURSIVE {_WHOLE_GRAPH}, timed AS (
    SELECT unit_nbr, step_seq_id, step_dep_id, greatest(took, 0) AS duration
    FROM runnable LEFT JOIN (
        SELECT unit_nbr, step_seq_id,
            max(epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS took
        FROM step_runs WHERE outcome = 'done' GROUP BY ALL) USING (unit_nbr, step_seq_id)
), heads AS (
    SELECT unit_nbr, step_seq_id, duration AS head FROM timed WHERE step_dep_id = 0
    UNION ALL
    SELECT t.unit_nbr, t.step_seq_id, max(head + duration)
    FROM heads h JOIN timed t ON t.unit_nbr = h.unit_nbr AND t.step_dep_id = h.step_seq_id
    GROUP BY ALL
), tails AS (
    SELECT DISTINCT unit_nbr, step_seq_id, 0::BIGINT AS tail FROM timed
    UNION ALL
    SELECT unit_nbr, step_dep_id, max(tail + duration)
    FROM tails JOIN timed USING (unit_nbr, step_seq_id) GROUP BY ALL
)
SELECT unit_nbr, step_seq_id, duration, head AS earliest_finish,
    max(head) OVER (PARTITION BY unit_nbr) - head - tail AS slack
FROM (SELECT DISTINCT unit_nbr, step_seq_id, duration FROM timed)
JOIN (SELECT unit_nbr, step_seq_id, max(head) AS head FROM heads GROUP BY ALL)
    USING (unit_nbr, step_seq_id)
JOIN (SELECT unit_nbr, step_seq_id, max(tail) AS tail FROM tails GROUP BY ALL)
    USING (unit_nbr, step_seq_id)
"""

ORDER_VIOLATIONS = f"""
WITH {PARENTS_DONE}
SELECT DISTINCT attempt_id, step_dep_id, unit_nbr, step_seq_id, started_at,
    done_at AS parent_done_at
FROM step_runs JOIN parents_done USING (unit_nbr, step_seq_id)
WHERE done_at IS NULL OR done_at > started_at
"""
