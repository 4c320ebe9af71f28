"""Per-profession counts for job reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_mart_counts(
    report: DataFrame, mart_rows: DataFrame, rows_col: str, cnt_col: str | None = None
) -> DataFrame:
    """Add each profession's row count as ``rows_col`` and, optionally, its total ``cnt`` as ``cnt_col`` (default 0)."""
    aggregates = {rows_col: F.count("*")}
    if cnt_col:
        aggregates[cnt_col] = F.sum("cnt")
    counts = mart_rows.groupBy("profession_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        report.join(counts, "profession_id", "left")
        .fillna(0, list(aggregates))
        .select(*report.columns, *aggregates)
    )
