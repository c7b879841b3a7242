"""Approximate price percentiles and audit sampling for sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, percentile_approx, when, year

from forecourt.operators.joins import lookup
from forecourt.operators.sampling import stratified_sample
from forecourt.plans.cleaning import flag_duplicate_sales
from forecourt.session import materialize

PERCENTILES = (5, 25, 50, 75, 95)


def compute_price_percentiles(
    valid_sales: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate price percentiles per model and year.

    Each result is an observed price with a relative rank error of at most 1/`accuracy`.
    """
    fractions = [pct / 100 for pct in PERCENTILES]
    percentile_cols = [
        col("prices")[i].alias(f"p{pct:02d}") for i, pct in enumerate(PERCENTILES)
    ]
    return (
        valid_sales.groupBy("model", year("invoice_date").alias("sale_year"))
        .agg(
            count("*").alias("n_sales"),
            percentile_approx("price_clean", fractions, accuracy).alias("prices"),
        )
        .select("model", "sale_year", "n_sales", *percentile_cols)
    )


def sample_for_audit(sales: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of `size` raw sales per year and cleaning outcome."""
    reject_reason = when(isnull("price_clean"), "UNPRICED").when(
        col("is_duplicate"), "DUPLICATE"
    )
    strata = {
        "outcome": reject_reason.otherwise("COUNTED"),
        "sale_year": year("invoice_date"),
    }
    labelled = flag_duplicate_sales(sales).withColumns(strata)
    row_counts = materialize(labelled.groupBy(*strata, *sales.columns).count())
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("count").alias("stratum_rows")
    )
    sample = stratified_sample(row_counts, list(strata), "count", size, seed)
    sample_with_sizes = lookup(sample, stratum_sizes, list(strata), match_nulls=True)
    return sample_with_sizes.select(*strata, "stratum_rows", *sales.columns)
