"""Pipeline that builds a training data mix from raw documents.

Each stage takes the previous stage's output and the data directory. Its result is written to
shared storage before the next stage reads it. Every stage preserves all input columns and returns
an empty DataFrame for empty input. The filtering stages also drop rows with a null id and
deduplicate repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from forecourt.llm.decontamination import find_leaks
from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.jaccard_join import group_near_duplicates
from forecourt.llm.language import identify_languages, train_language_model
from forecourt.llm.mixing import mix
from forecourt.llm.queries import TRAINING_MIX
from forecourt.llm.selection import filter_documents
from forecourt.llm.tables import store
from forecourt.sources.extract import Extract

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one language, using a model trained on `lang`.

    Drops texts that are null, empty or have no letters. If no row is labelled, drops all rows.
    """
    predictions = identify_languages(docs, train_language_model(docs))
    return filter_documents(docs, predictions, col("score") >= MIN_LANGUAGE_SHARE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the highest id. Null and empty texts compare equal."""
    return filter_documents(docs, find_exact_duplicates(docs), col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are retained."""
    return filter_documents(
        docs, group_near_duplicates(docs), col("doc_id") == col("component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` table item. Texts with no words are retained."""
    leaks = find_leaks(docs, Extract(spark, sf_dir).read("benchmark"))
    return filter_documents(docs, leaks, size("leaks") == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering repeats in `copy`."""
    return mix(docs, TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    docs = Extract(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
