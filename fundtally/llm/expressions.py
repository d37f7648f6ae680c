"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of all non-overlapping matches, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced in a lambda for each array element, which makes
    iterating over a text's words quadratic. Binding it to a lambda variable makes each use a lookup.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def tiebreak_key(docs: DataFrame) -> Column:
    """Build a sort key from all columns except ``text`` to break ties between rows."""
    key_cols = [
        quoted_col(name).cast("string") for name in docs.columns if name != "text"
    ]
    return array(*key_cols)
