"""Detect companies that the keyword rule misclassifies as individuals."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    size,
    to_date,
    transform,
)

from forecourt.functions.labels import COMPANY_KEYWORDS
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import words
from forecourt.models.classifier import train_and_score
from forecourt.session import materialize


def _tokenize_name() -> Column:
    """Tokenize `name`, stripping punctuation and dropping legal forms to avoid label leakage.

    "PT." is dropped too: the rule misses it, so the model would associate it with individuals.
    """
    tokens = transform(
        words("name"), lambda word: regexp_replace(word, r"\p{Punct}", "")
    )
    return array_except(tokens, lit(["", *COMPANY_KEYWORDS]))


def predict_company_scores(customers: DataFrame, cutoff: date) -> DataFrame:
    """Score how likely each cleaned, named customer is to be a company, by name and birth date.

    The model trains on the keyword rule's labels for customers registered before `cutoff`, with
    the keywords excluded from the features. An INDIVIDUAL with a high `company_score` may be
    misclassified.
    """
    metadata_terms = array(
        concat(lit("birth date "), "dob_flag"), format_string("%d words", size("words"))
    )
    labeled = materialize(
        customers.filter(all_not_null("name"))
        .withColumn("words", _tokenize_name())
        .select(
            "id",
            "name",
            "customer_type",
            coalesce(to_date("created_at") < cutoff, lit(False)).alias("in_training"),
            (col("customer_type") == "CORPORATE").alias("marked"),
            concat("words", metadata_terms).alias("terms"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    dataset = hashing_tf.transform(labeled)
    scored = train_and_score(
        dataset.filter("in_training"), dataset, "marked", "company_score"
    )
    return scored.drop("marked", "terms", "features")
