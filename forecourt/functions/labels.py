"""Classification rules for customer type, price class and service priority."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, upper, when

from forecourt.functions.text import SPACE_CLASS

# Legal entity designators that identify a company name.
COMPANY_KEYWORDS = ("PT", "CV", "UD", "KOPERASI", "YAYASAN", "FIRMA", "LTD", "LLC")

# Minimum price (inclusive) for each class.
PRICE_CLASSES = {"LOW": 100_000_000, "MEDIUM": 250_000_001, "HIGH": 400_000_001}

# Minimum visits per year for each priority above LOW.
SERVICE_PRIORITIES = {"MED": 5, "HIGH": 11}


def customer_type(name: Column, keywords: Sequence[str] = COMPANY_KEYWORDS) -> Column:
    """Classify a name as CORPORATE (whole-word keyword match), UNKNOWN (null) or INDIVIDUAL."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    padded_name = concat(lit(" "), upper(name), lit(" "))
    is_company = padded_name.rlike(
        f"[{SPACE_CLASS}](?:{keyword_pattern})[{SPACE_CLASS}]"
    )
    return (
        when(name.isNull(), "UNKNOWN")
        .when(is_company, "CORPORATE")
        .otherwise("INDIVIDUAL")
    )


def band(value: Column, thresholds: Mapping[str, int], below: str) -> Column:
    """Return the label of the highest threshold that `value` meets, or `below` if it meets none."""
    label = lit(below)
    for name in sorted(thresholds, key=thresholds.get):
        label = when(value >= thresholds[name], name).otherwise(label)
    return label


def price_class(price: Column) -> Column:
    """Classify a price as LOW, MEDIUM or HIGH, or UNKNOWN if it is too low for a vehicle."""
    return band(price, PRICE_CLASSES, below="UNKNOWN")


def service_priority(visits: Column) -> Column:
    """Classify a vehicle's annual visit count as LOW, MED or HIGH priority."""
    return band(visits, SERVICE_PRIORITIES, below="LOW")
