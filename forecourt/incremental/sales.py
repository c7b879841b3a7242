"""Incrementally load new sales into the clean sales table and the sales mart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, lit, when

from forecourt.operators.columns import add_audit_timestamp, union_all
from forecourt.operators.joins import get_batch_keys, flag_exists, lookup
from forecourt.plans.cleaning import SALE_KEY, get_valid_sales, flag_duplicate_sales
from forecourt.plans.marts import aggregate_revenue, compute_monthly_revenue
from forecourt.session import materialize
from forecourt.sources.warehouse import Batch, Table

# Partition expression used for incremental updates of the clean sales table.
BY_MONTH = "date_format(invoice_date, 'yyyy-MM')"


def read_affected_months(table: Table, new_sales: DataFrame) -> DataFrame:
    """Read the month partitions affected by `new_sales`, pruning all other files."""
    return table.partitioned_by(BY_MONTH).read(table.partitions_of(new_sales))


def _filter_to_affected_days(history: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Filter history, before any shuffle, to the dates on which new sales can have duplicates."""
    invoice_dates = get_batch_keys(new_sales, ["invoice_date"])
    return lookup(
        history, invoice_dates, ["invoice_date"], "left_semi", match_nulls=True
    )


def append_sales(
    table: Table, new_sales: DataFrame, batch: Batch, run_time: datetime
) -> DataFrame:
    """Clean and append new sales, which must have been created after all stored sales.

    Returns the appended rows, with `seen_in_history` marking duplicates of a stored sale. Stored
    rows predate the batch, so their flags cannot change and they are not rewritten.
    """
    if table.has_applied(batch):
        new_sales = new_sales.limit(0)
    history = _filter_to_affected_days(
        read_affected_months(table, new_sales), new_sales
    )
    appended = materialize(
        flag_exists(
            flag_duplicate_sales(new_sales), history, SALE_KEY, "seen_in_history"
        ).withColumn("is_duplicate", col("is_duplicate") | col("seen_in_history"))
    )
    table.append(
        add_audit_timestamp(appended.drop("seen_in_history"), "cleaned_at", run_time),
        [batch],
    )
    return appended


def update_sales_mart(
    mart: Table,
    history: DataFrame,
    new_sales: DataFrame,
    batch: Batch,
    run_time: datetime,
) -> DataFrame:
    """Merge new sales into the stored mart, rewriting only the affected month partitions.

    `history` holds earlier sales with their `price_clean`; new rows that duplicate them are
    skipped. Returns the mart rows whose total changed, with `old_total` and `new_total`.
    """
    if mart.has_applied(batch):
        new_sales = new_sales.limit(0)
    history = _filter_to_affected_days(history, new_sales)
    flagged = flag_exists(get_valid_sales(new_sales), history, SALE_KEY, "seen")
    revenue_delta = materialize(compute_monthly_revenue(flagged.filter(~col("seen"))))
    months = mart.partitioned_by("periode").partitions_of(revenue_delta)
    existing = mart.read(months).withColumns(
        {"old_total": col("total"), "old_rows": lit(1)}
    )
    merged = materialize(
        aggregate_revenue(
            union_all([existing, revenue_delta]), ["total", "old_total", "old_rows"]
        )
    )
    rows = add_audit_timestamp(
        merged.drop("old_total", "old_rows"), "updated_at", run_time
    )
    mart.append(rows, [batch], replacing=months)
    return merged.select(
        "periode",
        "class",
        "model",
        when(col("old_rows") > 0, col("old_total")).alias("old_total"),
        col("total").alias("new_total"),
    ).filter(~equal_null("old_total", "new_total"))
