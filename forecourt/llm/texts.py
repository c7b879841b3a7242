"""Helpers for processing text in size-bounded Arrow batches and as byte and token arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import lengths_to_offsets, chunk_bounds

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 4 << 20


def select_id_and_text(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `cols`, to avoid column name collisions."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *cols
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects a task to return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of up to roughly `BLOCK_BYTES` of `text`."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch.slice(start, stop - start)


def map_blocks(
    docs: DataFrame, func: Callable[[pa.RecordBatch], list], ddl: str
) -> DataFrame:
    """Apply `func` to each block of documents. It must return the columns declared in `ddl`."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            yield pa.record_batch(func(block), schema=schema)

    return docs.mapInArrow(process_partition, ddl)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across tasks."""
    values = texts.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i consists of `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
        words = tokenized.values
        offsets = tokenized.offsets.to_numpy().astype(np.int64)
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word in every text as a flat array."""
        return hash_texts(self.vocabulary)[self.ids]
