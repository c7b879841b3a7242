"""Incrementally update the clean service table and the after-sales mart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from forecourt.functions.text import fold_spelling
from forecourt.operators.columns import add_audit_timestamp, union_all
from forecourt.operators.duplicates import diff_rows
from forecourt.operators.joins import get_batch_keys, fits_broadcast, lookup
from forecourt.plans import marts
from forecourt.plans.cleaning import flag_vin_in_sales
from forecourt.session import materialize
from forecourt.sources.warehouse import Batch, Table

_MART_KEY = ("vehicle", "periode")


def update_visits(
    table: Table,
    new_visits: DataFrame,
    sales: DataFrame,
    batch: Batch,
    run_time: datetime,
) -> DataFrame:
    """Append new visits to the clean table, and correct stored flags for late-arriving sales.

    `sales` holds all sales to date. A matched VIN never becomes unmatched, so the table is
    partitioned by `vin_in_sales` and only the small unmatched partition is rechecked and rewritten.

    Returns the updated table with a `change` column: NEW, CORRECTED or SAME.
    """
    if table.has_applied(batch):
        return table.read().withColumn("change", lit("SAME"))
    table.partitioned_by("vin_in_sales")
    matched = table.read(["true"]).withColumn("change", lit("SAME"))
    unmatched = table.read(["false"]).drop("vin_in_sales")
    visits_to_check = union_all(
        [unmatched, new_visits.withColumn("change", lit("NEW"))]
    )
    change_type = when(col("vin_in_sales"), "CORRECTED").otherwise("SAME")
    flagged = materialize(
        add_audit_timestamp(
            flag_vin_in_sales(visits_to_check, sales), "cleaned_at", run_time
        ).withColumn("change", coalesce("change", change_type))
    )
    table.append(flagged.drop("change"), [batch], replacing=["false"])
    return matched.unionByName(flagged)


def _with_vehicle_key(df: DataFrame) -> DataFrame:
    """Add `vehicle`, the normalized VIN used in the mart key."""
    return df.withColumn("vehicle", fold_spelling(col("vin")))


def _affected_vehicle_years(
    visit_counts: DataFrame,
    new_counts: DataFrame,
    new_sales: DataFrame,
    changed_customers: DataFrame,
) -> DataFrame:
    """Return the mart keys that new visits, newly sold VINs or changed customers may affect."""
    sold_vins = get_batch_keys(new_sales, ["vin"]).withColumn("sold", lit(True))
    changed_ids = get_batch_keys(changed_customers, ["customer_id"]).withColumn(
        "changed", lit(True)
    )
    flagged = lookup(
        lookup(visit_counts, changed_ids, ["customer_id"]),
        sold_vins,
        ["vin"],
        match_nulls=True,
    )
    affected = union_all([new_counts, flagged.filter("sold OR changed")])
    return get_batch_keys(_with_vehicle_key(affected), _MART_KEY)


def update_service_mart(
    mart: Table,
    visit_counts: Table,
    tables: marts.ServiceTables,
    batch: Batch,
    run_time: datetime,
    *,
    new_sales: DataFrame,
    changed_customers: DataFrame,
) -> DataFrame:
    """Recompute the stored mart's rows for the vehicle-years that a batch may affect.

    `tables.visits` holds only the batch's visits, which are aggregated and appended to the stored
    `visit_counts`. The other `tables` are full snapshots that include the batch.
    `changed_customers` holds the `customer_id` of every customer with a new name or address. Only
    mart files that contain an affected row are rewritten.

    Returns the rows REMOVED from or ADDED to the mart; an updated row appears as both.
    """
    if mart.has_applied(batch):
        empty = mart.read().drop("updated_at").limit(0)
        return diff_rows(empty, empty)
    new_counts = materialize(marts.preaggregate_visits(tables.visits))
    visit_counts.append(new_counts, [batch])
    affected_keys = _affected_vehicle_years(
        visit_counts.read(), new_counts, new_sales, changed_customers
    )
    affected_flag = {"affected": lit(True)}
    flagged_keys = affected_keys.withColumns(affected_flag)

    def join_affected_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        joined = lookup(
            _with_vehicle_key(df), flagged_keys, _MART_KEY, how, match_nulls=True
        )
        return joined.drop("vehicle")

    affected_counts = marts.filter_sold_vehicles(
        join_affected_keys(visit_counts.read()), tables.sales
    )
    enriched = marts.join_contacts(
        affected_counts, marts.get_customer_contacts(tables.customers, tables.addresses)
    )
    rebuilt = marts.build_service_mart(
        marts.aggregate_visit_counts(enriched), run_time
    ).withColumns(affected_flag)
    files_to_rewrite = mart.due_for_rewrite(mart.per_file(join_affected_keys))
    existing = join_affected_keys(mart.read_files(files_to_rewrite), "left")
    if not fits_broadcast(affected_keys):
        # Materialize the join so that separating retained from replaced rows takes one shuffle.
        existing = materialize(existing)
    rows = existing.filter(isnull("affected")).unionByName(rebuilt)
    written_files = mart.rewrite(files_to_rewrite, rows, [batch], rebalance=False)
    before, after = (
        snapshot.filter("affected").drop("affected", "updated_at")
        for snapshot in (existing, mart.read_files(written_files, "affected boolean"))
    )
    return diff_rows(before, after)
