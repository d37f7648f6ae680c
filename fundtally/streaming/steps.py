"""Streaming job for batch step attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundtally.graphs import PARENT_KEYS, STEP_KEYS, UNIT_COL
from fundtally.operators import dependencies, step_runs
from fundtally.operators.skew import join_lookup
from fundtally.schemas import LONG, TIMESTAMP, schema
from fundtally.sources.pruning import touched_by
from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable
from fundtally.streaming import batches


def release_steps(
    store: Store, attempts: DataFrame, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a step into ``step_releases`` once all its parents have completed.

    Each micro-batch reads only its own units and evaluates only the children of its completed
    steps. A late-arriving record with an earlier completion time moves the release time earlier.
    """
    table_schema = schema(unit_nbr=LONG, step=LONG, done_at=TIMESTAMP)
    completed_steps = store.table("done_steps", table_schema, key=STEP_KEYS)

    def process_batch(batch_label: str, batch_df: DataFrame) -> None:
        batches.merge_aggregates(completed_steps, batch_label, batch_df)
        parents = completed_steps.written(batch_label).withColumnRenamed(
            "step", "parent"
        )
        unit_filter = touched_by(parents, UNIT_COL)
        edges = dependencies.filter_valid_rules(rules.filter(unit_filter)).select(
            *STEP_KEYS, "parent"
        )
        children = (
            join_lookup(edges, parents, PARENT_KEYS, "left_semi")
            .select(STEP_KEYS)
            .distinct()
        )
        affected_edges = join_lookup(edges, children, STEP_KEYS, "left_semi").distinct()
        released = step_runs.releases(
            affected_edges, completed_steps.read().filter(unit_filter)
        )
        step_releases(store).merge(batch_label, dependencies.with_table_names(released))

    return batches.start(
        store,
        "step-releases",
        step_runs.get_completion_times(attempts),
        process_batch,
        every,
    )


def step_releases(store: Store) -> StoredTable:
    """Return the table of steps that are ready to run, with their release times."""
    table_schema = schema(
        unit_nbr=LONG, step_seq_id=LONG, parents=LONG, released_at=TIMESTAMP
    )
    return store.table("step_releases", table_schema, key=["unit_nbr", "step_seq_id"])
