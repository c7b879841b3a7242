"""Recommend vehicle models based on what buyers of a customer's latest model purchased next."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnull, lit, posexplode

from forecourt.functions.nulls import all_not_null
from forecourt.operators.joins import broadcast_if_small, lookup
from forecourt.operators.ranking import top_n_per_group
from forecourt.reports.customers import build_purchase_sequences
from forecourt.session import materialize

# A purchase's weight halves every year, which down-weights discontinued models.
_HALF_LIFE_DAYS = 365

# Prior weight shared among the best sellers, which stabilizes rankings when data is sparse.
_PRIOR_VOTES = 2


def recommend_models(sales: DataFrame, cutoff: date, top_n: int = 3) -> DataFrame:
    """Recommend `top_n` models, ranked best first, to each customer who bought before `cutoff`."""

    def decayed_count(date_col: str) -> Column:
        return F.sum(
            F.pow(0.5, datediff(lit(cutoff), date_col) / _HALF_LIFE_DAYS)
        ).alias("votes")

    purchases = materialize(
        build_purchase_sequences(sales.filter(col("invoice_date") < cutoff))
    )
    popularity = materialize(
        purchases.groupBy("model").agg(decayed_count("invoice_date"))
    )
    best_sellers = [
        row.model for row in popularity.orderBy(desc("votes"), "model").head(top_n)
    ]
    ranked = posexplode(lit(best_sellers).cast("array<string>")).alias(
        "place", "next_model"
    )
    prior_weight = (_PRIOR_VOTES * F.pow(0.5, col("place") + 1)).alias("votes")
    fallbacks = popularity.select("model", ranked).select(
        "model", "next_model", prior_weight
    )
    transitions = (
        purchases.filter(all_not_null("next_model"))
        .groupBy("model", "next_model")
        .agg(decayed_count("next_date"))
        .unionByName(fallbacks)
        .groupBy("model", "next_model")
        .agg(F.sum("votes").alias("votes"))
    )
    top_models = top_n_per_group(
        transitions, ["model"], [desc("votes"), "next_model"], top_n, "choice"
    )
    latest_purchases = purchases.filter(isnull("next_model")).select(
        "customer_id", "model"
    )
    return lookup(
        latest_purchases, broadcast_if_small(top_models), ["model"], "inner"
    ).select("customer_id", "choice", col("next_model").alias("model"))
