"""Suggested corrections for values that cleaning rejects or gets wrong. No table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    datediff,
    equal_null,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    struct,
    to_date,
    translate,
    trim,
    when,
)

from forecourt.functions.aggregates import widen
from forecourt.functions.text import SPACE_CLASS, match_key
from forecourt.operators.duplicates import keep_first
from forecourt.operators.edits import find_one_edit_pairs
from forecourt.operators.joins import lookup
from forecourt.quality.records import with_median_price
from forecourt.session import materialize

# Matches free-text prices: currency prefix, grouped digits, decimals or a dash, "million" suffix.
# The decimal separator is a dot or comma and must differ from the thousands separator.
_PRICE_PATTERN = (
    r"(?i)^(?:rp\.? ?|idr ?)?(\d{1,3}([., ])\d{3}(?:\2\d{3})*+|\d+)"
    r"(?:(?!\2)[.,](?:(\d\d?)|-))? ?(jt|juta)?$"
)


def _parse_price_leniently(price: Column) -> Column:
    normalized = trim(regexp_replace(price, f"[{SPACE_CLASS}]+", " "))
    integer_part, decimals, million_suffix = (
        regexp_extract(normalized, _PRICE_PATTERN, n) for n in (1, 3, 4)
    )
    trailing_digits = when(million_suffix != "", rpad(decimals, 6, "0")).otherwise("")
    return concat(translate(integer_part, "., ", ""), trailing_digits).try_cast(
        "bigint"
    )


def suggest_price_repairs(sales: DataFrame, factor: int = 2) -> DataFrame:
    """Return sales rows whose leniently parsed price differs from `price_clean`.

    Cleaning rejects "Rp 231.500.000" and "231,5 jt", and parses "231.500.000,00" 100 times too
    high. Cents are dropped. `plausible` indicates whether `repaired_price` is within `factor` of
    the model's yearly median.
    """
    repaired = widen(col("repaired_price"))
    median = widen(col("median_price"))
    is_plausible = (repaired * factor >= median) & (repaired <= median * factor)
    return (
        with_median_price(sales)
        .withColumn("repaired_price", _parse_price_leniently(col("price")))
        .filter(
            isnotnull("repaired_price") & ~equal_null("repaired_price", "price_clean")
        )
        .withColumn("plausible", coalesce(is_plausible, lit(False)))
    )


def find_misdated_visits(visits: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Return visits dated in the wrong year, with a `corrected_date` inferred from `created_at`.

    Most visits are entered within `max_lag_days`. If shifting the date by whole years puts it in
    that range, a mistyped year is far more likely than an entry on the visit's anniversary.
    """
    entry_date = to_date("created_at")
    years_off = F.round(datediff("service_date", entry_date) / 365.25).cast("int")
    return (
        visits.select("service_ticket", "vin", "service_date", "created_at")
        .withColumn("years_off", years_off)
        .withColumn(
            "corrected_date", add_months("service_date", -12 * col("years_off"))
        )
        .filter(col("years_off") != 0)
        .filter(datediff(entry_date, "corrected_date").between(0, max_lag_days))
    )


def find_misspelt_cities(addresses: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Return cities one edit away from a city with at least `min_count_ratio` times the addresses.

    Cities whose most frequent provinces differ are treated as distinct. Names are compared and
    returned in lowercase. If several candidates match, the most frequent is suggested.
    """
    province_sort_key = when(isnotnull("province"), struct(-col("count"), "province"))
    cities = materialize(
        addresses.groupBy("city", "province")
        .count()
        .groupBy(
            match_key("city").alias("city"), match_key("province").alias("province")
        )
        .agg(F.sum("count").alias("count"))
        .filter(isnotnull("city"))
        .groupBy("city")
        .agg(
            F.sum("count").alias("n_addresses"),
            F.min(province_sort_key)["province"].alias("province"),
        )
    )
    suggested_cities = cities.toDF(
        "suggested_city", "suggested_addresses", "suggested_province"
    )
    candidates = lookup(
        find_one_edit_pairs(cities, cities, "city", "suggested_city"), cities, ["city"]
    )
    province_mismatch = coalesce(
        col("province") != col("suggested_province"), lit(False)
    )
    matches = (
        lookup(candidates, suggested_cities, ["suggested_city"])
        .filter(
            (col("suggested_addresses") >= min_count_ratio * col("n_addresses"))
            & ~province_mismatch
        )
        .drop("province", "suggested_province")
    )
    order_by = [-col("suggested_addresses"), "suggested_city"]
    return keep_first(matches, ["city", "n_addresses"], order_by)
