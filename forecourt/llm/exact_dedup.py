"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each input partition counts its text fingerprints in filters, one per slice of the fingerprint
range. The filters are grouped by slice and merged. Only texts whose fingerprint occurs more than
once are compared, so a hash collision adds work but never causes a document to be dropped.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    lit,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.llm.arrays import run_offsets
from forecourt.llm.bitmaps import build_bitmap, filter_by_bitmap
from forecourt.llm.quotient_filter import QuotientFilter
from forecourt.llm.tables import find_hot_keys, salted_join, store
from forecourt.llm.texts import select_id_and_text
from forecourt.session import materialize

_ROWS_PER_SLICE = 500_000
_BATCHES_PER_FILTER = 64
_MIN_SLICE_BITS = 5


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its count in `rows`."""
    slice_bits = (fingerprints.count() // _ROWS_PER_SLICE).bit_length()
    key_bits = max(bits - max(slice_bits, _MIN_SLICE_BITS), 2)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_FILTER):
            values = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in chunk]
            )
            distinct, counts = np.unique(values, return_counts=True)
            slices, keys = np.divmod(distinct, 1 << key_bits)
            offsets = run_offsets(slices)
            filters = [
                QuotientFilter.of(
                    keys[start:stop], counts[start:stop], key_bits
                ).to_bytes()
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                [slices[offsets[:-1]], pa.array(filters)], ["slice", "filter"]
            )

    def merge_filters(
        slice_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            batch_filters = map(QuotientFilter.from_bytes, batch["filter"].to_pylist())
            merged = [QuotientFilter.merge([*merged, *batch_filters])]
        keys, counts = merged[0].entries()
        duplicates = slice_key[0].as_py() << key_bits | keys[counts > 1]
        yield pa.record_batch([duplicates, counts[counts > 1]], ["fingerprint", "rows"])

    filters = fingerprints.mapInArrow(build_filters, "slice bigint, filter binary")
    return filters.groupBy("slice").applyInArrow(
        merge_filters, "fingerprint bigint, rows bigint"
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Callable[[str], Column] = F.max,
    normalize: Callable[[Column], Column] | None = None,
    fingerprint_bits: int = 52,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if their bytes are equal after the optional `normalize`. The `keep`
    aggregate selects the id to retain. `fingerprint_bits`, from 2 to 63, affects only performance.

    Null and empty texts are duplicates of each other. Identical rows are each counted and all get
    the same result. A row with a null id is kept only if every id in its group is null.
    """
    texts = select_id_and_text(docs)
    if normalize:
        texts = select_id_and_text(texts.withColumn("text", normalize(col("text"))))
    fingerprint = shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    texts = texts.withColumn("fingerprint", fingerprint)
    digest = sha2("text", 256).alias("text_sha256")
    digests = store(texts.select("doc_id", "fingerprint", digest), "digests")
    duplicates = materialize(
        _find_duplicate_fingerprints(digests.select("fingerprint"), fingerprint_bits)
    )
    hot_keys = find_hot_keys(duplicates, "fingerprint", "rows")

    prefiltered = filter_by_bitmap(
        texts, col("fingerprint"), build_bitmap(duplicates, col("fingerprint"))
    )
    candidates = salted_join(prefiltered, duplicates, ["fingerprint"], hot_keys)
    candidates = store(candidates.drop("rows"), "suspected-copies")
    groups = candidates.groupBy("fingerprint", "text").agg(
        keep("doc_id").alias("keep_id"), count("*").alias("group_size"), digest
    )
    verified = salted_join(candidates, groups, ["fingerprint", "text"], hot_keys)
    unique = salted_join(digests, duplicates, ["fingerprint"], hot_keys, "left").filter(
        isnull("rows")
    )
    unique = unique.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)})
    is_kept = equal_null("doc_id", "keep_id").alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256"]
    return verified.select(columns).union(unique.select(columns))
