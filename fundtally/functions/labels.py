"""Names and titles for exported reconciliation reports."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    md5,
    regexp_replace,
    when,
)

from fundtally.functions.columns import ColumnOrName, as_column
from fundtally.functions.dates import format_run_stamp
from fundtally.schemas import EQUITIES

_MAX_FOLDER_NAME_LENGTH = 120
_SAFE_CHARS = "A-Za-z0-9 &+_.-"


def asset_class(security_type: ColumnOrName) -> Column:
    """Map a security type to ``Equities`` or ``Bonds``."""
    return _choose_by_security_type(security_type, "Equities", "Bonds")


def report_name(
    security_type: ColumnOrName,
    fund: ColumnOrName,
    instrument: ColumnOrName,
    run_time: datetime,
) -> Column:
    """Build a report name, e.g. ``[Equity]FUND_TICKER_2025_06_01_080000``."""
    tag = _choose_by_security_type(security_type, "[Equity]", "[Bond]")
    return concat(
        tag, concat_ws("_", fund, instrument, lit(format_run_stamp(run_time)))
    )


def report_title(security_type: ColumnOrName, security_name: ColumnOrName) -> Column:
    """Build a report title, e.g. ``Name: Acme Motors (Equity)``."""
    type_label = _choose_by_security_type(security_type, "Equity", "Govt. Bond")
    return format_string(
        "Name: %s (%s)", coalesce(security_name, lit("None")), type_label
    )


def sanitize_folder_name(name: ColumnOrName) -> Column:
    """Return the name if it is filesystem-safe; otherwise sanitize it and append a hash."""
    name = as_column(name)
    sanitized = left(
        regexp_replace(name, f"[^{_SAFE_CHARS}]", "_"), lit(_MAX_FOLDER_NAME_LENGTH)
    )
    is_safe = name.rlike(rf"\A[{_SAFE_CHARS}]{{1,{_MAX_FOLDER_NAME_LENGTH}}}\z")
    return when(is_safe, name).otherwise(concat_ws("~", sanitized, md5(name)))


def _choose_by_security_type(
    security_type: ColumnOrName, equity: str, bond: str
) -> Column:
    return when(as_column(security_type) == EQUITIES, equity).otherwise(bond)
