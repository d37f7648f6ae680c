"""Graph algorithms on edge tables.

Dependency tables contain one graph per unit: many small graphs and a few large ones. ``units``
routes each unit to one of two implementations: ``in_task`` solves units within its size limit in a
single pass, and ``by_joins`` solves units of any size with iterative joins. Results are identical.
"""

# Parent 0 is a sentinel, not a real step. A step that depends only on it can start immediately.
START_STEP = 0
UNIT_COL = "unit_nbr"
STEP_KEYS = [UNIT_COL, "step"]
PARENT_KEYS = [UNIT_COL, "parent"]
