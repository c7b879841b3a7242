"""Address history and audits of the address feed.

The feed is first deduplicated to one row per customer and daily file drop. Each window partition
therefore has at most one row per calendar day, which limits skew from often-repeated fleet customers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from forecourt.addresses.merging import FEED_ORDER, get_latest_updates
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import strip
from forecourt.operators.columns import strip_strings, union_all
from forecourt.operators.joins import as_of_join
from forecourt.schemas import ADDRESS_PARTS


def _known_addresses(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Union the latest update per customer and drop with the stored rows (null `drop_date`)."""
    dedup_keys = ["customer_id", "drop_date"]
    daily_updates = get_latest_updates(updates, dedup_keys).select(
        *dedup_keys, *ADDRESS_PARTS
    )
    return union_all(
        [daily_updates, strip_strings(addresses.select("customer_id", *ADDRESS_PARTS))]
    )


def _flag_address_changes(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Flag whether each known address is the customer's `first` or `changed` from the previous."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("drop_date")
    )
    address_struct = struct(*ADDRESS_PARTS)
    return (
        _known_addresses(updates, addresses)
        .withColumn("previous", lag(address_struct).over(customer_window))
        .withColumn("first", isnull("previous"))
        .withColumn(
            "changed", ~col("first") & ~address_struct.eqNullSafe(col("previous"))
        )
    )


def build_address_history(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history, with `valid_from` inclusive and `valid_to` exclusive.

    The stored address is the first version, with a null `valid_from`. No-op updates add no version.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("drop_date")
    )
    return (
        _flag_address_changes(updates, addresses)
        .filter(col("first") | col("changed"))
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version"),
            *ADDRESS_PARTS,
            col("drop_date").alias("valid_from"),
            lead("drop_date").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def join_addresses_as_of_visit(
    visits: DataFrame, updates: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join each visit to the customer's address as of the service date.

    `origin` is DROP for the latest update on or before that date, falling back to STORED, then NONE.
    """
    visit_columns = ["service_ticket", "vin", "customer_id", "service_date"]
    origin = when(isnull("drop_date"), "STORED").otherwise("DROP")
    known_addresses = _known_addresses(updates, addresses).withColumn("origin", origin)
    return (
        as_of_join(
            visits.select(*visit_columns),
            known_addresses,
            "customer_id",
            "service_date",
            "drop_date",
        )
        .fillna({"origin": "NONE"})
        .select(*visit_columns, "origin", "drop_date", *ADDRESS_PARTS)
    )


def audit_drops(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the delivery status, row counts and change counts for each day of the feed."""
    is_late = bool_or(to_date("landed_at") > col("drop_date"))
    delivery_stats = updates.groupBy("drop_date").agg(
        when(is_late, "LATE").otherwise("ON_TIME").alias("status"),
        count("*").alias("rows_read"),
        count_if(isnull("customer_id")).alias("rows_dropped"),
    )
    change_counts = (
        _flag_address_changes(updates, addresses)
        .groupBy("drop_date")
        .agg(
            count_if("first").alias("n_inserted"),
            count_if("changed").alias("n_changed"),
            count_if(~col("first") & ~col("changed")).alias("n_unchanged"),
        )
    )
    date_range = updates.agg(
        sequence(F.min("drop_date"), F.max("drop_date")).alias("days")
    )
    return (
        date_range.select(explode("days").alias("drop_date"))
        .join(delivery_stats, "drop_date", "left")
        .join(change_counts, "drop_date", "left")
        .fillna({"status": "MISSING"})
        .fillna(0)
    )


def find_stale_addresses(updates: DataFrame) -> DataFrame:
    """Find customers whose latest address was overwritten by an older, late-arriving drop."""
    update_struct = struct("drop_date", *ADDRESS_PARTS)

    def strip_address_fields(struct_name: str) -> list[Column]:
        return [strip(col(struct_name)[part]).alias(part) for part in ADDRESS_PARTS]

    return (
        updates.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            max_by(update_struct, struct("landed_at", *FEED_ORDER)).alias("applied"),
            max_by(update_struct, struct(*FEED_ORDER)).alias("newest"),
        )
        .filter(
            ~struct(*strip_address_fields("applied")).eqNullSafe(
                struct(*strip_address_fields("newest"))
            )
        )
        .select(
            "customer_id",
            col("applied.drop_date").alias("applied_drop"),
            col("newest.drop_date").alias("newest_drop"),
            strip("applied.address").alias("stale_address"),
            *strip_address_fields("newest"),
        )
    )
