"""Export the marts as sorted report files. Tables are unordered, so sorting happens only here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, desc

from forecourt.operators.joins import broadcast_if_small, lookup
from forecourt.operators.ranking import add_row_number, add_running_totals
from forecourt.plans.marts import MODEL_COLLATION
from forecourt.session import materialize
from forecourt.sources.files import escape_glob


def build_sales_report(mart: DataFrame, collation: str = MODEL_COLLATION) -> DataFrame:
    """Sort the sales mart by month, class (as a string) and model, numbering rows in `sort_rank`."""
    df = mart.select("periode", "class", "model", "total")
    order_by = ["periode", "class", collate("model", collation), "model"]
    ranked = add_row_number(df, order_by, "sort_rank")
    return ranked.select("sort_rank", *df.columns).orderBy("sort_rank")


def build_service_report(mart: DataFrame) -> DataFrame:
    """Sort the after-sales mart by year and visit count, both descending. Ties share a `sort_rank`."""
    df = materialize(mart.drop("updated_at"))
    rank_keys = ["periode", "count_service"]
    order_by = [col("periode").cast("int").desc_nulls_last(), desc("count_service")]
    cumulative_counts = add_running_totals(
        df.groupBy(*rank_keys).count(), order_by, {"reached": col("count")}
    )
    ranks = cumulative_counts.select(
        *rank_keys, (col("reached") - col("count") + 1).alias("sort_rank")
    )
    # Many rows share one rank; the extra sort columns let Spark split them across files.
    return (
        lookup(df, broadcast_if_small(ranks), rank_keys, match_nulls=True)
        .select("sort_rank", *df.columns)
        .orderBy("sort_rank", "vin", "customer_name", "address")
    )


def write_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a report to a new directory and read it back. File name order follows the sort order."""
    report.write.parquet(output_dir)
    return report.sparkSession.read.schema(report.schema).parquet(
        escape_glob(output_dir)
    )
