"""Publish the monthly and all-time fund rankings as SQL views and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.functions.money import EXACT_AMOUNT
from fundtally.operators import performance
from fundtally.schemas import DATE, DOUBLE, EQUITIES, LONG, TEXT, schema
from fundtally.sources.store import Store
from fundtally.sources.stored_table import StoredTable

# View names exposed to SQL users.
MONTHLY_VIEW = "TopPerformingFundsMonthly"
ALL_TIME_VIEW = "AllTimeTopPerformingFund"

# Catalog views are stored as SQL text, so these queries duplicate the logic of
# ``get_monthly_winners`` and ``get_top_funds_by_wins``.
_MONTHLY_WINNERS = f"""
WITH totals AS (
    SELECT datetime, fund, sum(CAST(realised_pl AS {EXACT_AMOUNT.simpleString()})) AS total
    FROM {{positions}}
    WHERE financial_type = '{EQUITIES}' AND fund IS NOT NULL AND datetime IS NOT NULL
    GROUP BY datetime, fund
)
SELECT count(*) AS rank, datetime, min_by(fund, struct(total IS NULL, -total, fund)) AS fund,
    CAST(round(max(total), 2) AS DOUBLE) AS total_pl
FROM totals GROUP BY datetime
"""
_MOST_WINS = """
SELECT fund, count(*) AS ranking FROM {winners} GROUP BY fund ORDER BY ranking DESC, fund LIMIT 1
"""


def publish_views(positions: DataFrame) -> None:
    """Register both rankings as temporary views, recomputed from ``positions`` on each query."""
    _register_views(_compute_monthly_winners(positions))


def persist_rankings(store: Store, label: str, positions: DataFrame) -> None:
    """Write both rankings to the store and register temporary views over the stored data."""
    monthly = monthly_table(store)
    monthly.replace(label, _compute_monthly_winners(positions))
    _register_views(monthly.written(label))
    all_time_table(store).replace(label, store.spark.table(ALL_TIME_VIEW))


def publish_catalog_views(store: Store, database: str) -> None:
    """Create or replace permanent views in ``database`` over the latest stored rankings.

    Any session that shares the catalog can query them without this library.
    """
    for view, table in (MONTHLY_VIEW, monthly_table(store)), (
        ALL_TIME_VIEW,
        all_time_table(store),
    ):
        view_name = _quote_identifier(database, view)
        source = _quote_identifier("parquet", table.last_written().uri)
        columns = ", ".join(table.schema.names)
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {source}"
        )


def publish_views_over_table(
    spark: SparkSession, positions_table: str, database: str
) -> None:
    """Create or replace both rankings as permanent views over a positions table in the catalog.

    The views are created in ``database`` and reflect the table's current data. As with any
    file-based table, a session that has already queried them must run ``REFRESH TABLE`` on a view
    to see rows appended by another session.
    """
    table = spark.catalog.getTable(positions_table)
    if table.isTemporary:
        raise ValueError(f"{positions_table} would not outlive this session")
    source = _quote_identifier(table.catalog, *table.namespace, table.name)
    monthly_view = _quote_identifier(database, MONTHLY_VIEW)
    all_time_view = _quote_identifier(database, ALL_TIME_VIEW)
    spark.sql(
        f"CREATE OR REPLACE VIEW {monthly_view} AS {_MONTHLY_WINNERS.format(positions=source)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {all_time_view} AS {_MOST_WINS.format(winners=monthly_view)}"
    )


def monthly_table(store: Store) -> StoredTable:
    """Return the table of the top fund by equity P&L per report date, as of the latest run."""
    table_schema = schema(rank=LONG, datetime=DATE, fund=TEXT, total_pl=DOUBLE)
    return store.table("top_fund_monthly", table_schema)


def all_time_table(store: Store) -> StoredTable:
    """Return the table that stores the fund with the most wins, as of the latest run."""
    return store.table("top_fund_all_time", schema(fund=TEXT, ranking=LONG))


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _compute_monthly_winners(positions: DataFrame) -> DataFrame:
    return performance.get_monthly_winners(performance.equity_totals(positions))


def _register_views(winners: DataFrame) -> None:
    winners.createOrReplaceTempView(MONTHLY_VIEW)
    all_time = performance.get_top_funds_by_wins(
        winners.sparkSession.table(MONTHLY_VIEW)
    )
    all_time.createOrReplaceTempView(ALL_TIME_VIEW)
