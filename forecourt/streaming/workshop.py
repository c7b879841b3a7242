"""Streaming jobs for workshop load, service episodes, priority alerts and unmatched visits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import year_period
from forecourt.functions.labels import SERVICE_PRIORITIES
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import upper_trim
from forecourt.operators.columns import union_all
from forecourt.operators.intervals import merge_intervals
from forecourt.operators.joins import (
    get_batch_keys,
    broadcast_if_small,
    fits_broadcast,
    lookup,
)
from forecourt.operators.ranking import top_n_per_group
from forecourt.plans.marts import among, get_sold_vins
from forecourt.session import materialize
from forecourt.sources.warehouse import Batch, Warehouse
from forecourt.streaming.runner import Runner, merge_into, append_and_compact

WORKSHOP_LOAD = "workshop_load"
SERVICE_EPISODES = "service_episodes"
PRIORITY_ALERTS = "priority_alerts"
UNMATCHED_VISITS = "unmatched_visits"

_STATE_PARTITIONS = 8


def follow_workshop_load(
    runner: Runner, visits: DataFrame, window_days: int = 7
) -> StreamingQuery:
    """Maintain `workshop_load`: visits created per service type, in windows that slide by one day.

    State holds one row per day and type, so it uses few partitions unless the runner overrides
    that. Exploding daily counts into windows avoids copying each visit `window_days` times.
    """
    load_table = runner.warehouse.table(WORKSHOP_LOAD).ensure(
        "window_start date, service_type string, visits bigint, backdated bigint"
    )
    created_date = to_date("created_at")
    daily_counts = (
        visits.filter(isnotnull("created_at"))
        .groupBy(
            created_date.alias("day"), upper_trim("service_type").alias("service_type")
        )
        .agg(
            F.count("*").alias("visits"),
            count_if(col("service_date") < created_date).alias("backdated"),
        )
    )

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        window_starts = array(
            *[date_sub("day", offset) for offset in range(window_days)]
        )
        load_table.replace(
            batch_df.withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "service_type")
            .agg(F.sum("visits").alias("visits"), F.sum("backdated").alias("backdated"))
        )

    runner = replace(
        runner, state_partitions=runner.state_partitions or _STATE_PARTITIONS
    )
    return runner.start(WORKSHOP_LOAD, daily_counts, process_batch, "complete")


def follow_service_episodes(
    runner: Runner, visits: DataFrame, max_gap_days: int = 14
) -> StreamingQuery:
    """Maintain `service_episodes`: each vehicle's visits, sessionized by `max_gap_days`.

    A late-arriving visit can extend an episode or merge two. The table is partitioned by episode
    end year, and a file is rewritten only if a new visit is within `max_gap_days` of one of its
    episodes.
    """
    episodes = runner.warehouse.table(SERVICE_EPISODES)
    episodes.ensure(
        "vin string, first_service date, last_service date, visits bigint, ended int"
    )
    episodes.partitioned_by("ended")

    def merge_episodes(df: DataFrame) -> DataFrame:
        merged = merge_intervals(
            df, "vin", "first_service", "last_service", "visits", max_gap_days
        )
        return merged.withColumn("ended", F.year("last_service"))

    def prune_partitions(updates: DataFrame) -> set[str]:
        (min_year,) = updates.agg(
            F.year(date_sub(F.min("first_service"), max_gap_days))
        ).first()
        return {
            year
            for year in episodes.partitions
            if min_year is not None and int(year) >= min_year
        }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates = (
            batch_df.groupBy("vin", col("service_date").alias("first_service"))
            .agg(F.count("*").alias("visits"))
            .withColumns(
                {"last_service": col("first_service"), "ended": F.year("first_service")}
            )
        )
        within_gap = col("fresh.first_service").between(
            date_sub("first_service", max_gap_days),
            date_add("last_service", max_gap_days),
        )
        merge_into(
            episodes,
            updates,
            batch,
            keys=["vin"],
            combine=merge_episodes,
            reach=prune_partitions,
            provided=[within_gap],
        )

    valid_visits = visits.select("vin", "service_date").filter(
        all_not_null("vin", "service_date")
    )
    return runner.start(SERVICE_EPISODES, valid_visits, process_batch)


def read_repair_episodes(warehouse: Warehouse) -> DataFrame:
    """Return the stored service episodes that span more than one day."""
    episodes = warehouse.read(SERVICE_EPISODES).drop("ended")
    return episodes.filter(col("first_service") < col("last_service"))


def follow_priority_alerts(
    runner: Runner, visits: DataFrame, sales: DataFrame
) -> StreamingQuery:
    """Add a row to `priority_alerts` when a sold vehicle's yearly visit count reaches MED or HIGH.

    `raised_in_batch` is the batch that crossed the threshold, and never changes. `reached_at` is
    the `created_at` of the visit that reached it, and late data may move it earlier. The number of
    timestamps a batch appends per vehicle and year is capped at the highest threshold.
    """
    keys = ["vin", "periode"]
    max_threshold = max(SERVICE_PRIORITIES.values())
    earliest_visits = runner.warehouse.table(f"{PRIORITY_ALERTS}_visits")
    earliest_visits.ensure("periode string, vin string, created_at timestamp_ntz")
    earliest_visits.partitioned_by("periode")
    alerts = runner.warehouse.table(PRIORITY_ALERTS).ensure(
        "periode string, vin string, priority string, reached_at timestamp_ntz, "
        "raised_in_batch bigint"
    )
    alerts.partitioned_by("periode")
    priority_exprs = [
        when(col("nth") == count, name) for name, count in SERVICE_PRIORITIES.items()
    ]
    sold_vins = broadcast_if_small(get_sold_vins(sales))

    def rank_visits(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, keys, ["created_at"], max_threshold, "nth")

    def deduplicate_alerts(df: DataFrame) -> DataFrame:
        min_exprs = [
            F.min(name).alias(name) for name in ("reached_at", "raised_in_batch")
        ]
        return df.groupBy(*keys, "priority").agg(*min_exprs)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if alerts.has_applied(batch):
            return
        append_and_compact(
            earliest_visits,
            among(batch_df, sold_vins),
            batch,
            lambda df: rank_visits(df).drop("nth"),
        )
        same_year_visits = earliest_visits.read(earliest_visits.partitions_of(batch_df))
        visit_history = lookup(
            same_year_visits, get_batch_keys(batch_df, keys), keys, "left_semi"
        )
        candidates = rank_visits(visit_history).select(
            *keys,
            coalesce(*priority_exprs).alias("priority"),
            col("created_at").alias("reached_at"),
            lit(batch.sequence).alias("raised_in_batch"),
        )
        merge_into(
            alerts,
            candidates.filter(all_not_null("priority")),
            batch,
            keys=keys,
            combine=deduplicate_alerts,
        )

    valid_visits = visits.filter(
        all_not_null("service_ticket", "vin", "service_date", "created_at")
    )
    events = valid_visits.select(
        year_period("service_date").alias("periode"), "vin", "created_at"
    )
    return runner.start(PRIORITY_ALERTS, events, process_batch)


def follow_unmatched_visits(
    runner: Runner, visits: DataFrame, sales: DataFrame, grace_hours: int = 168
) -> StreamingQuery:
    """Maintain `unmatched_visits`: visits with no sale for their VIN by the end of a grace period.

    Both inputs are streams. A visit matches a sale created before it or up to `grace_hours` after.
    Later sales cannot undo a match, so matched visits are dropped immediately, and unmatched ones
    remain until a matching sale arrives. The state store holds each VIN's earliest sale, so a batch
    does not rescan past sales, and it rewrites only the files whose visits it changes.
    """
    visit_cols = ["service_ticket", "vin", "customer_id", "created_at"]
    unmatched = runner.warehouse.table(UNMATCHED_VISITS).ensure(
        "service_ticket string, vin string, customer_id bigint, created_at timestamp_ntz, "
        "sale_entered timestamp_ntz"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Evaluate the batch even if it was already applied, since that updates the state store.
        batch_df = materialize(batch_df)
        if unmatched.has_applied(batch):
            return
        sold_vins = batch_df.filter(isnotnull("first_sale")).select("vin", "first_sale")
        sold_vins = broadcast(sold_vins) if fits_broadcast(sold_vins) else sold_vins
        sale_time_changed = [~equal_null("sale_entered", "first_sale")]
        affected_files = unmatched.per_file(
            lambda df: lookup(
                df, sold_vins, ["vin"], "left_semi", provided=sale_time_changed
            )
        )
        files_to_rewrite = unmatched.due_for_rewrite(affected_files)
        new_visits = batch_df.filter(isnotnull("created_at")).select(*visit_cols)
        joined = lookup(
            union_all([unmatched.read_files(files_to_rewrite), new_visits]),
            sold_vins,
            ["vin"],
        )
        joined = joined.select(
            *visit_cols, least("sale_entered", "first_sale").alias("sale_entered")
        )
        deadline = col("created_at") + make_dt_interval(hours=lit(grace_hours))
        is_unmatched = isnull("sale_entered") | (col("sale_entered") > deadline)
        unmatched.rewrite(files_to_rewrite, joined.filter(is_unmatched), [batch])

    visits, sales = (
        df.filter(all_not_null("vin", "created_at")) for df in (visits, sales)
    )
    # Include visits in the aggregation so that it also emits the current state of their VINs.
    vin_events = union_all([sales.select("vin", "created_at"), visits.select("vin")])
    first_sales = vin_events.groupBy("vin").agg(F.min("created_at").alias("first_sale"))
    visits_and_sales = union_all([visits.select(*visit_cols), first_sales])
    return runner.start(UNMATCHED_VISITS, visits_and_sales, process_batch, "update")
