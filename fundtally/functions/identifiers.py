"""Normalization of the security names and identifiers reported by funds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    trim,
    upper,
    when,
)

from fundtally.functions.columns import ColumnOrName

SEDOL_LENGTH = 7

# Prefixes that some funds' source systems add to every security name.
_NAME_PREFIX = r"\A(?:POS-|HLD-|Z_)"


def clean_name(name: ColumnOrName) -> Column:
    """Strip the prefix, collapse whitespace and uppercase the name. Return null if empty."""
    collapsed = regexp_replace(_strip_prefix(name), r"[ \t\r\n\xA0]+", " ")
    return normalize_code(collapsed)


def name_words(name: ColumnOrName) -> Column:
    """Strip the prefix and return the sorted, distinct, uppercased ASCII alphanumeric tokens."""
    words = regexp_extract_all(_strip_prefix(name), lit("[A-Za-z0-9]+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: upper(word))))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim spaces and uppercase the code. Return null if the result is empty."""
    return nullif(upper(trim(code)), lit(""))


def clean_sedol(sedol: ColumnOrName) -> Column:
    """Normalize a SEDOL and restore any leading zeros dropped by spreadsheets."""
    code = normalize_code(sedol)
    return when(length(code) < SEDOL_LENGTH, lpad(code, SEDOL_LENGTH, "0")).otherwise(
        code
    )


def _strip_prefix(name: ColumnOrName) -> Column:
    return regexp_replace(name, _NAME_PREFIX, "")
