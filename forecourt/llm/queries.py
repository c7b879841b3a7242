"""Corpus queries with production settings, each taking a Spark session and a data directory.

Each query applies one operator to a whole table and returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from forecourt.llm.decontamination import find_leaks
from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.identifiers import KINDS
from forecourt.llm.jaccard_join import group_near_duplicates
from forecourt.llm.language import identify_languages, train_language_model
from forecourt.llm.licenses import train_license_model, scan_licenses
from forecourt.llm.lm_scoring import score_texts, train_text_model
from forecourt.llm.main_text import extract_main_text, train_from_markup
from forecourt.llm.mixing import MixConfig, allocate_copies, round_robin_weights
from forecourt.llm.personal_data import find_personal_data
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from forecourt.llm.subwords import encode_corpus
from forecourt.sources.extract import Extract

TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]), budget=1.0, max_rate=3.0)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).read("documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on all but the 10% `held_out` split."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0, 10)
    corpus = encode_corpus(docs, learned=~held_out)
    scores = score_texts(corpus, train_text_model(corpus))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 25% `held_out` split."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_seeds(kind: str) -> Column:
        return size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("bigint")

    seeds = F.filter("spans", lambda span: span["seed"])
    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = Extract(spark, data_dir).read("pages")
    texts = extract_main_text(pages, train_from_markup(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and smallest edit distance."""
    leaks = find_leaks(
        _documents(spark, data_dir), Extract(spark, data_dir).read("benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        get("leaks", 0)["distance"].alias("distance"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family, its match scores and all detected families."""
    docs = _documents(spark, data_dir)
    top_notice = get("notices", 0)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license",
        top_notice["probability"].alias("probability"),
        top_notice["similarity"].alias("similarity"),
        array_join(sort_array("notices.family"), ",").alias("families"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return group_near_duplicates(_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id as kept."""
    return find_exact_duplicates(_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    allocations = allocate_copies(_documents(spark, data_dir), TRAINING_MIX)
    return allocations.select("doc_id", "size", "source_size", "target", sampled_words)
