"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(*[as_column(column).isNotNull() for column in columns])


def all_of(*conditions: Column) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    result = lit(True)
    for condition in conditions:
        result &= condition
    return result


def explode_condition_names(conditions: dict[str, Column]) -> Column:
    """Emit one row per condition, containing its name if it is true and null otherwise."""
    return explode(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def prevent_pushdown(column: Column) -> Column:
    """Wrap the column in a generator to block predicate pushdown without changing its value.

    Spark pushes down a filter on a derived column by inlining the column's expression, so an
    expensive parse is evaluated repeatedly. Generator output is never inlined.
    """
    return explode(array(column))
