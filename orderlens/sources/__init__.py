"""Sources and sinks: the Parquet tables, CSV and Parquet exports, SQL over results."""

from orderlens.sources.files import (
    LOSSLESS_CSV,
    MissingColumnsError,
    csv_export,
    csv_scan,
    parquet_export,
    require_columns,
    select_by_name,
    sql_over_view,
)
from orderlens.sources.tables import (
    ORDER_LOG_COLUMNS,
    ORDER_TIME_COLUMNS,
    TABLES,
    read_table,
    table_path,
)

__all__ = [
    "LOSSLESS_CSV",
    "MissingColumnsError",
    "ORDER_LOG_COLUMNS",
    "ORDER_TIME_COLUMNS",
    "TABLES",
    "csv_export",
    "csv_scan",
    "parquet_export",
    "read_table",
    "require_columns",
    "select_by_name",
    "sql_over_view",
    "table_path",
]
