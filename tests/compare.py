"""Helpers for comparing query results against DuckDB reference SQL."""

import importlib
import math
from pathlib import Path

import duckdb


def get_reference_sql(query):
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows(to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match, allowing rounding from summation order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_normalize_rows(actual), _normalize_rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def get_query_plan(df, mode="simple"):
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_rows(table):
    doubles_last = sorted(table.schema, key=lambda field: str(field.type) == "double")
    return sort_rows(to_tuples(table.select([field.name for field in doubles_last])))


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
