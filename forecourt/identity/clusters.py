"""Cluster customers that are transitively linked by shared attributes or vehicles.

Customers who share a key are linked to the lowest id in their group instead of pairwise. This
yields the same connected components with one edge per member, regardless of group size.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.aggregates import exact_sum, widen
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import match_key
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup
from forecourt.schemas import ADDRESS_PARTS
from forecourt.session import materialize


def _with_component_aggregates(
    members: DataFrame, key: str, edges: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Return each member's key with aggregates over its connected component."""
    components = connected_components(edges).withColumnRenamed("node", key)
    labeled = members.join(components, key, "left").withColumn(
        "component", coalesce("component", key)
    )
    component_stats = labeled.groupBy("component").agg(*aggregates)
    return lookup(
        labeled.select(key, "component"), component_stats, ["component"]
    ).drop("component")


def resolve_identities(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign each clean customer a `cluster_id` (the cluster's lowest id) and a `cluster_size`.

    Two registrations belong to the same identity if they match on at least two of name, birth
    date and street address. Matches are transitive, with no limit on path length.
    """
    streets = addresses.select(
        col("customer_id").alias("id"), match_key("address").alias("street")
    )
    attributes = customers.select(
        "id",
        match_key("name").alias("name"),
        col("dob_clean").cast("string").alias("born"),
    ).join(streets, "id", "left")
    attribute_pairs = [
        struct(
            lit(index).alias("kind"), col(left).alias("one"), col(right).alias("other")
        )
        for index, (left, right) in enumerate(
            combinations(["name", "born", "street"], 2)
        )
    ]
    join_keys = ["kind", "one", "other"]
    customer_keys = (
        materialize(attributes).select("id", inline(array(*attribute_pairs))).dropna()
    )
    shared_keys = (
        customer_keys.groupBy(*join_keys)
        .agg(F.min("id").alias("a"), count("*").alias("claimants"))
        .filter(col("claimants") > 1)
    )
    edges = lookup(customer_keys, shared_keys, join_keys, "inner").select(
        "a", col("id").alias("b")
    )
    aggregates = [F.min("id").alias("cluster_id"), count("*").alias("cluster_size")]
    return _with_component_aggregates(customers.select("id"), "id", edges, aggregates)


def build_master_records(
    identities: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    valid_sales: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Build one master record per identity, aggregating sales and visits across its registrations.

    Name, birth date and address are each taken from the latest registration that has a value.
    """
    customer_details = [
        addresses.select("customer_id", struct(*ADDRESS_PARTS).alias("home")),
        valid_sales.groupBy("customer_id").agg(
            F.sum(widen(col("price_clean"))).alias("total")
        ),
        visits.groupBy("customer_id").agg(count("*").alias("visits")),
    ]
    members = customers.join(identities, "id")
    for df in customer_details:
        members = members.join(df.withColumnRenamed("customer_id", "id"), "id", "left")

    def get_latest_non_null(column: str) -> Column:
        return max_by(
            column, when(isnotnull(column), struct("created_at", "id"))
        ).alias(column)

    return (
        members.groupBy("cluster_id")
        .agg(
            count("*").alias("members"),
            *map(get_latest_non_null, ["name", "dob_clean", "home"]),
            exact_sum(col("total")).alias("total"),
            zeroifnull(F.sum("visits")).alias("visits"),
        )
        .select(
            "cluster_id", "members", "name", "dob_clean", "home.*", "total", "visits"
        )
    )


def group_by_shared_vehicles(
    sales: DataFrame, visits: DataFrame, max_customers: int = 10
) -> DataFrame:
    """Group customers who are transitively linked by vehicles they bought or had serviced.

    A VIN with more than `max_customers` customers is treated as a placeholder and excluded.
    """
    link_cols = ["vin", "customer_id"]
    links = (
        sales.select(*link_cols)
        .unionByName(visits.select(*link_cols))
        .filter(all_not_null(*link_cols))
        .distinct()
    )
    vehicles = (
        links.groupBy("vin")
        .agg(F.min("customer_id").alias("anchor"), count("*").alias("sharers"))
        .filter(col("sharers") <= max_customers)
    )
    edges = materialize(
        lookup(links, vehicles, ["vin"], "inner").select("anchor", "customer_id")
    )
    # Attribute each vehicle to its lowest customer id to avoid double counting.
    vehicle_count = count_if(col("anchor") == col("customer_id")).alias("anchored")
    aggregates = [
        F.min("customer_id").alias("group_id"),
        count("*").alias("n_customers"),
        F.sum("anchored").alias("n_vehicles"),
    ]
    members = edges.groupBy("customer_id").agg(vehicle_count)
    return _with_component_aggregates(
        members, "customer_id", edges.toDF("a", "b"), aggregates
    )
