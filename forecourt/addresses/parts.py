"""Free-text address parsing and household matching."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    substr,
    trim,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from forecourt.functions.text import fold_spelling, null_if_empty, squeeze
from forecourt.operators.joins import lookup
from forecourt.session import materialize

# Canonical street types and their common abbreviations.
STREET_TYPES = {
    "Jalan": ("Jln", "Jl"),
    "Gang": ("Gg",),
    "Lorong": ("Lrg", "Lr"),
    "Komplek": ("Kompleks", "Komp"),
    "Perumahan": ("Perum",),
    "Ruko": (),
}

# Components after the street name: "No. 12A", "Blok C/7", "RT 1/RW 2" (neighbourhood), "Unit 3F".
_NUMBER = r"\b(?:nomor|no)\b\.? ?0*(\d+[a-z]?)\b"
_BLOCK = r"\b(?:blok|blk)\b\.? ?([a-z]{1,2}\d*|\d+)(?: ?[/-] ?0*(\d+[a-z]?))?\b"
_NEIGHBOURHOOD = r"\brt\.? ?0*(\d+) ?[/,]? ?rw\.? ?0*(\d+)\b"
_UNIT = r"\b(?:unit|flat|apt|suite|kamar)\b\.? ?(?:no\b\.? ?)?0*([a-z]?\d+[a-z]?(?:[/-]\w+)?|[a-z])\b"
_STREET = (
    rf'^(.*?)(?=[,;"(\\]|(?:^| )(?:{_NUMBER}|{_BLOCK}|{_NEIGHBOURHOOD}|{_UNIT})|$)'
)
_BARE_NUMBER = r" 0*(\d+[a-z]?)$"

# A building name may precede the street, so road types take precedence over estate types.
_ROADS = ("Jalan", "Gang", "Lorong")

# Addresses that match on these columns, ignoring case and accents, belong to the same household.
HOUSEHOLD_KEY = ("city", "street_type", "street_name", "house_number", "block", "unit")


def _extract_group(column: Column | str, pattern: str, group: int = 1) -> Column:
    return null_if_empty(trim(regexp_extract(column, f"(?i){pattern}", group)))


def _extract_pair(column: str, pattern: str) -> Column:
    return null_if_empty(
        upper(
            concat_ws(
                "/", _extract_group(column, pattern), _extract_group(column, pattern, 2)
            )
        )
    )


def _normalize_street_type(token: Column) -> Column:
    type_by_alias = {
        alias.lower(): street_type
        for street_type, abbreviations in STREET_TYPES.items()
        for alias in (street_type, *abbreviations)
    }
    type_map = map_from_arrays(
        lit(list(type_by_alias)), lit(list(type_by_alias.values()))
    )
    return try_element_at(type_map, fold_spelling(token))


def _text_before_street(street_types: Iterable[str]) -> Column:
    """Return the text before the first of `street_types`, or null if none precedes the remarks."""
    type_pattern = "|".join(
        alias
        for street_type in street_types
        for alias in (street_type, *STREET_TYPES[street_type])
    )
    pattern = rf'(?i)^([^;"(\\]*?)\b(?:{type_pattern})[. ]'
    prefix = regexp_extract("_text", pattern, 1)
    return when(col("_text").rlike(pattern) & ~prefix.rlike(f"(?i){_NUMBER}"), prefix)


def split_addresses(addresses: DataFrame) -> DataFrame:
    """Parse `address` into component columns. Missing components are null.

    Adds `street_type` (unabbreviated), `street_name`, `house_number`, `block`, `rt_rw`, `unit` and
    `remarks`, which holds any unparsed text. If there is no explicit "No.", a trailing number in
    the street name is used as the house number.
    """
    remarks = col("_rest")
    for pattern in (_UNIT, _NUMBER, _BLOCK, _NEIGHBOURHOOD):
        remarks = regexp_replace(remarks, f"(?i)^(.*?){pattern}[ ,;]*", "$1")
    prefix = coalesce(
        _text_before_street(_ROADS), _text_before_street(STREET_TYPES), lit("")
    )
    after_street = substr("_text", zeroifnull(length("_street")) + 1)
    street_without_type = regexp_replace("_street", r"^[^ .]+[ .]*", "")
    street_name = when(isnull("street_type"), col("_street")).otherwise(
        street_without_type
    )
    name_without_number = when(
        isnull("_stated"), regexp_replace("_name", f"(?i){_BARE_NUMBER}", "")
    )
    return (
        addresses.withColumn("_text", squeeze("address"))
        .withColumn("_lead", prefix)
        .withColumn("_text", substr("_text", length("_lead") + 1))
        .withColumn("_street", _extract_group("_text", _STREET))
        .withColumn("_rest", concat("_lead", ltrim(after_street, lit(" ,;"))))
        .withColumn("street_type", _extract_group("_street", "^([^ .]+)"))
        .withColumn("street_type", _normalize_street_type(col("street_type")))
        .withColumn("_name", street_name)
        .withColumn(
            "_stated",
            _extract_group(regexp_replace("_rest", f"(?i){_UNIT}", ""), _NUMBER),
        )
        .withColumn(
            "street_name",
            null_if_empty(initcap(coalesce(name_without_number, "_name"))),
        )
        .withColumn(
            "house_number",
            upper(coalesce("_stated", _extract_group("_name", _BARE_NUMBER))),
        )
        .withColumn("block", _extract_pair("_rest", _BLOCK))
        .withColumn("rt_rw", _extract_pair("_rest", _NEIGHBOURHOOD))
        .withColumn("unit", upper(_extract_group("_rest", _UNIT)))
        .withColumn("remarks", null_if_empty(btrim(remarks, lit(' ,;"\\'))))
        .drop("_text", "_lead", "_street", "_rest", "_name", "_stated")
    )


def assign_households(addresses: DataFrame) -> DataFrame:
    """Group customers into households by normalized address.

    `household_id` is the lowest customer id in the household. A customer whose address is missing
    the city, the street, or both house number and block forms a single-member household.
    """
    parsed_addresses = split_addresses(addresses).withColumn("city", squeeze("city"))
    has_number_or_block = isnotnull("house_number") | isnotnull("block")
    is_complete = isnotnull("city") & isnotnull("street_name") & has_number_or_block
    match_key = when(
        is_complete, array(*[fold_spelling(col(name)) for name in HOUSEHOLD_KEY])
    )
    keyed_customers = materialize(
        parsed_addresses.select("customer_id", match_key.alias("door"))
    )
    aggregates = [
        F.min("customer_id").alias("household_id"),
        count("*").alias("members"),
    ]
    shared_households = (
        keyed_customers.groupBy("door").agg(*aggregates).filter(col("members") > 1)
    )
    return lookup(keyed_customers, shared_households, ["door"]).select(
        "customer_id",
        coalesce("household_id", "customer_id").alias("household_id"),
        coalesce("members", lit(1)).alias("members"),
    )
