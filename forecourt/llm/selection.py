"""Filter documents by an operator's per-document results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    every,
    isnotnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from forecourt.llm.bitmaps import build_bitmap, filter_by_bitmap
from forecourt.llm.tables import store


def filter_documents(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Return the documents whose result satisfies `condition`, with all their columns.

    `results` has a row with `doc_id` for each row of `docs`. Rows that share an id are kept only if
    all of them pass, and are then deduplicated by text. Rows with a null id cannot be joined to
    their result and are dropped. Most retained documents are not shuffled.
    """
    results_by_id = results.groupBy("doc_id").agg(
        every(condition.eqNullSafe(True)).alias("passes"), count("*").alias("rows")
    )
    flagged_ids = store(
        results_by_id.filter(~col("passes") | (col("rows") > 1)), "doubtful-ids"
    )
    rows = docs.filter(isnotnull("doc_id")).select(
        "doc_id", struct("*").alias("document")
    )
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    bitmap = build_bitmap(flagged_ids, id_hash)
    candidates = filter_by_bitmap(rows, id_hash, bitmap)
    false_positives = candidates.join(flagged_ids.hint("merge"), "doc_id", "left_anti")
    retained = (
        filter_by_bitmap(rows, id_hash, bitmap, "left_anti")
        .union(false_positives)
        .select("document")
    )
    if not (duplicate_ids := flagged_ids.filter("passes")).isEmpty():
        canonical_doc = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        duplicates = candidates.join(duplicate_ids, "doc_id", "left_semi").groupBy(
            "doc_id", "document.text"
        )
        retained = retained.union(duplicates.agg(canonical_doc).select("document"))
    return retained.select("document.*")
