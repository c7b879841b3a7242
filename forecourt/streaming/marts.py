"""Streaming jobs that maintain the sales and service marts from raw sales and visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.text import fold_spelling
from forecourt.operators.joins import broadcast_if_small
from forecourt.plans.cleaning import SALE_KEY, add_clean_price
from forecourt.plans.marts import (
    ServiceTables,
    aggregate_revenue,
    aggregate_visit_counts,
    among,
    get_customer_contacts,
    compute_monthly_revenue,
    to_service_mart_rows,
    get_sold_vins,
    preaggregate_visits,
    join_contacts,
)
from forecourt.schemas import ADDRESS_PARTS
from forecourt.session import materialize
from forecourt.sources.warehouse import Batch
from forecourt.streaming.runner import Runner, merge_into

LIVE_SALES = "live_sales_summary"
LIVE_SERVICE = "live_aftersales_summary"


def follow_sales(runner: Runner, sales: DataFrame) -> StreamingQuery:
    """Maintain `live_sales_summary`, deduplicating sales no matter how late a duplicate arrives.

    The state store retains every sale key. Deduplication uses an aggregation instead of
    `dropDuplicates` because partial aggregation removes duplicates before the shuffle.
    """
    mart = runner.warehouse.table(LIVE_SALES).ensure(
        "periode string, class string, model string, total bigint, n_sales bigint"
    )
    # In a stream, `current_timestamp` is the micro-batch timestamp, which is stable across replays.
    deduplicated_sales = (
        add_clean_price(sales)
        .filter(isnotnull("price_clean"))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*SALE_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def process_batch(new_sales: DataFrame, batch: Batch) -> None:
        # Evaluate the batch even if it was already applied, since that updates the state store.
        revenue_delta = materialize(compute_monthly_revenue(new_sales))
        if not mart.has_applied(batch):
            mart.replace(
                aggregate_revenue(mart.read().unionByName(revenue_delta)), [batch]
            )

    return runner.start(LIVE_SALES, deduplicated_sales, process_batch, "update")


def follow_service(runner: Runner, tables: ServiceTables) -> StreamingQuery:
    """Maintain `live_aftersales_summary`; `tables.visits` is a stream and the rest are static.

    The static tables are read once at startup. Each batch is pre-aggregated before the joins, and
    only affected files are rewritten. The untrimmed address parts used as grouping keys cannot be
    recovered from the formatted address, so they are stored in an extra column, `grouped_by`.
    """
    mart = runner.warehouse.table(LIVE_SERVICE).ensure(
        "periode string, vin string, customer_name string, address string, count_service int, "
        "priority string, grouped_by struct<address: string, city: string, province: string>"
    )
    sold_vins = broadcast_if_small(get_sold_vins(tables.sales))
    contacts = broadcast_if_small(
        get_customer_contacts(tables.customers, tables.addresses)
    )

    def to_mart_rows(groups: DataFrame) -> DataFrame:
        return to_service_mart_rows(groups, struct(*ADDRESS_PARTS).alias("grouped_by"))

    def reaggregate(df: DataFrame) -> DataFrame:
        return to_mart_rows(
            aggregate_visit_counts(df.drop("address").select("*", "grouped_by.*"))
        )

    def process_batch(visits: DataFrame, batch: Batch) -> None:
        merge_into(
            mart,
            among(preaggregate_visits(visits), sold_vins),
            batch,
            keys=["periode", "vin"],
            combine=reaggregate,
            fold=fold_spelling,
            complete=lambda visit_counts: to_mart_rows(
                join_contacts(visit_counts, contacts)
            ),
            rebalance=False,
        )

    mart.partitioned_by("periode")
    return runner.start(LIVE_SERVICE, tables.visits, process_batch)
