"""Joins from fact tables with potentially skewed keys to tables with few rows per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import Normalizer
from forecourt.operators.columns import get_string_columns
from forecourt.session import materialize

# Time bucket width, which caps the number of versions `as_of_join` compares with each event.
_BUCKET_DAYS = 32


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of scalar columns fits the broadcast threshold."""
    string_bytes = [zeroifnull(octet_length(name)) for name in get_string_columns(df)]
    row_bytes = sum(string_bytes, lit(16 * len(df.columns)).cast("bigint"))
    (total_bytes,) = df.agg(zeroifnull(F.sum(row_bytes))).first()
    return total_bytes <= _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small; otherwise joins shuffle it.

    Spark cannot estimate the size of a derived table, and by the time it has runtime statistics
    it has already shuffled the large side of the join.
    """
    materialized = materialize(df)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


def get_batch_keys(batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a batch's distinct join keys, for filtering large tables to the matching rows."""
    return broadcast_if_small(batch.select(*on).distinct())


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    fold: Normalizer | None = None,
    provided: Sequence[Column] = (),
) -> DataFrame:
    """Equi-join on same-named columns in a way that lets Spark split a hot key across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A plain join violates
    this when it is adjacent to an aggregate on the same key: Spark reuses the partitioning and
    the hot key ends up in one task. Null-safe equality partitions on derived expressions that
    no aggregate shares, so it is used even when nulls must not match.

    Retained fact rows whose null keys cannot match are salted with their input partition ID.

    Consecutive lookups on the same key would share their partitioning; join the two lookup
    tables first instead. Spark broadcasts `table` automatically when it is small enough.

    `how` is left, inner, left_semi or left_anti. String keys are normalized with `fold`, if given.
    `provided` holds additional join conditions.
    """
    if not match_nulls:
        table = table.filter(all_not_null(*on))
        if how in ("inner", "left_semi"):
            facts = facts.filter(all_not_null(*on))
    cols_to_normalize = get_string_columns(table) if fold else []
    join_keys = [
        fold(col(name)) if name in cols_to_normalize else col(name) for name in on
    ]
    fact_keys = [f"_fact_{name}" for name in on]
    table_keys = [f"_table_{name}" for name in on]
    facts = facts.withColumns(dict(zip(fact_keys, join_keys)))
    table = table.withColumns(dict(zip(table_keys, join_keys))).drop(*on)
    if not match_nulls and how in ("left", "left_anti"):
        facts = facts.withColumn(
            "_lane", when(~all_not_null(*fact_keys), spark_partition_id())
        )
        table = table.withColumn(
            "_no_lane", when(~all_not_null(*table_keys), spark_partition_id())
        )
        fact_keys = [*fact_keys, "_lane"]
        table_keys = [*table_keys, "_no_lane"]
    joined = facts.join(
        table, [*map(equal_null, fact_keys, table_keys), *provided], how
    )
    return joined.drop(*fact_keys, *table_keys)


def flag_exists(
    facts: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `other` has a row with the same key under null-safe equality."""
    keys = other.select(*on).distinct().withColumn("_found", lit(True))
    joined = lookup(facts, keys, on, match_nulls=True)
    return joined.withColumn(flag_col, isnotnull("_found")).drop("_found")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date_col: str,
    version_date_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key on or before the event date.

    `versions` must have at most one row per key and date. Null dates sort first, so an undated
    version is valid until the first dated one. Events without a matching version get nulls.

    Joining on the key alone would compare each event of a hot key with all of its versions.
    Keys with many versions are therefore split into time buckets, and each event is compared
    only with the versions valid during its bucket.
    """

    def to_epoch_day(name: str) -> Column:
        return coalesce(unix_date(name), lit(-(2**31)))

    def to_bucket(day: Column) -> Column:
        clamped_day = greatest("_busy.first", least(day, "_busy.last"))
        return when(isnull("_busy"), 0).otherwise(floor(clamped_day / _BUCKET_DAYS))

    key_window = Window.partitionBy(key)
    version_day = unix_date(version_date_col)
    day_bounds = struct(
        F.min(version_day).over(key_window).alias("first"),
        F.max(version_day).over(key_window).alias("last"),
    )
    intervals = materialize(
        versions.filter(all_not_null(key))
        .withColumn("_from", to_epoch_day(version_date_col))
        .withColumn(
            "_to", lead("_from", 1, 2**31 - 1).over(key_window.orderBy("_from")) - 1
        )
        .withColumn(
            "_busy", when(count("*").over(key_window) > _BUCKET_DAYS, day_bounds)
        )
    )
    buckets = sequence(to_bucket(col("_from")), to_bucket(col("_to")))
    bucketed_versions = intervals.withColumn("_stretch", explode(buckets)).drop("_busy")
    hot_keys = intervals.filter(col("_from") == col("_busy.last")).select(key, "_busy")
    event_day = to_epoch_day(event_date_col)
    bucketed_events = lookup(events, broadcast_if_small(hot_keys), [key]).withColumn(
        "_stretch", to_bucket(event_day)
    )
    in_interval = event_day.between(col("_from"), col("_to"))
    joined = lookup(
        bucketed_events, bucketed_versions, [key, "_stretch"], provided=[in_interval]
    )
    return joined.drop("_busy", "_stretch", "_from", "_to")
