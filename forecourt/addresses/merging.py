"""Upserts and inserts that maintain one current address per customer."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, zeroifnull

from forecourt.functions.nulls import all_not_null
from forecourt.operators.columns import add_audit_timestamp, strip_strings
from forecourt.operators.duplicates import keep_first, keep_last
from forecourt.operators.joins import fits_broadcast
from forecourt.operators.upsert import new_rows, upsert
from forecourt.schemas import ADDRESS_PARTS, CUSTOMER_ADDRESSES
from forecourt.session import materialize
from forecourt.sources.warehouse import Batch, Table, Warehouse

# A row's position in the address feed. This determines recency; the row's timestamps do not.
FEED_ORDER = ("drop_date", "line_no")

# Every writer stores the feed position with each address, in hidden metadata columns.
FEED_POSITION_SCHEMA = "drop_date date, line_no bigint"


def get_or_create_address_table(
    warehouse: Warehouse, initial_df: DataFrame | None = None
) -> Table:
    """Return the address table, creating it empty or from `initial_df` if it does not exist."""
    table = warehouse.table(CUSTOMER_ADDRESSES.name)
    if initial_df is not None and not table.exists:
        table.replace(initial_df)
    return table.ensure(CUSTOMER_ADDRESSES.ddl)


def _filter_keyed_updates(updates: DataFrame) -> DataFrame:
    columns = ["customer_id", *FEED_ORDER, *ADDRESS_PARTS, "created_at"]
    return updates.filter(all_not_null("customer_id")).select(*columns)


def get_latest_updates(
    updates: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the latest update per key (customer by default), with address fields trimmed."""
    return strip_strings(
        keep_last(_filter_keyed_updates(updates), keys, FEED_ORDER), ADDRESS_PARTS
    )


def merge_addresses(
    table: Table,
    batch_df: DataFrame,
    batches: Iterable[Batch] = (),
    *,
    supplied_when: Mapping[str, str] | None = None,
    only_if_newer: bool = False,
) -> DataFrame:
    """Upsert one row per customer and return the resulting table with each row's merge `action`.

    A single scan of the two key columns finds the maximum id and the files containing the batch's
    customers. Only those files are fully read and rewritten. With `only_if_newer`, an address is
    updated only if the incoming row has a later feed position than the stored row.
    """
    batch_df = materialize(batch_df)
    can_broadcast = fits_broadcast(batch_df)
    batch_keys = batch_df.select("customer_id", lit(True).alias("offered"))
    file_stats = table.per_file(
        lambda df: df.join(
            broadcast(batch_keys) if can_broadcast else batch_keys,
            "customer_id",
            "left",
        ),
        count("offered"),
        zeroifnull(F.max("id")),
    )
    files_to_rewrite = table.due_for_rewrite(
        name for name, (_, match_count, _) in file_stats.items() if match_count
    )
    merged_df = upsert(
        table.read_files(files_to_rewrite, FEED_POSITION_SCHEMA),
        batch_df,
        "customer_id",
        supplied_when=supplied_when,
        newer_by=FEED_ORDER if only_if_newer else (),
        highest_id=max((max_id for *_, max_id in file_stats.values()), default=0),
        batch_is_small=can_broadcast,
    )
    written_files = table.rewrite(files_to_rewrite, merged_df, batches)
    untouched_df = table.read_files(set(table.version.folders) - set(written_files))
    retained_df = untouched_df.withColumn("action", lit("KEPT"))
    return retained_df.union(table.read_files(written_files, "action string"))


def merge_updates(
    table: Table, updates: DataFrame, run_time: datetime, batches: Sequence[Batch] = ()
) -> DataFrame:
    """Merge staged updates into the address table and return it with each row's merge `action`.

    The merge is idempotent and atomic: a failure leaves the table unchanged.
    """
    return merge_addresses(
        table,
        add_audit_timestamp(get_latest_updates(updates), "ingested_at", run_time),
        batches,
    )


def append_first_addresses(table: Table, updates: DataFrame) -> None:
    """Insert the earliest update, unmodified, for each customer with no stored address.

    Ids continue from the table's maximum, in feed order. Existing rows are not updated or rewritten.
    """
    earliest_updates = keep_first(
        _filter_keyed_updates(updates), ["customer_id"], FEED_ORDER
    )
    inserts = new_rows(table.read(), earliest_updates, "customer_id", FEED_ORDER)
    table.rewrite([], inserts.withColumn("ingested_at", lit(None)))
