"""Partition documents into shards of a few megabytes that exchange messages via Spark's shuffle.

A document's shard is determined by its id, and a shard's rows are sorted. A task retried after an
executor loss therefore sees the same shard and sends the same records to the same destinations.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, octet_length, xxhash64

from forecourt.llm.arrays import list_sums, find_sorted_matches, run_offsets
from forecourt.llm.parcels import (
    MESSAGE_SCHEMA,
    Outbox,
    Routing,
    build_records,
    unpack,
    unpack_texts,
)
from forecourt.llm.texts import (
    BLOCK_BYTES,
    arrow_schema,
    split_batches,
    select_id_and_text,
)

# Target bytes of text per shard. A task needs about fifty times as much memory.
SHARD_BYTES_SETTING = "spark.forecourt.shardBytes"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "i8"), ("has_id", "?"), ("marked", "?")])
_KEY_COUNT_DTYPE = np.dtype(
    [("key", "u8"), ("count", "i8"), ("first", "i8"), ("sender", "i4")]
)
# Extra key bits beyond those needed to address every byte of the corpus, to keep collisions rare.
_SPARE_KEY_BITS = 10


@dataclass(frozen=True)
class Shard:
    """One shard's documents, sorted by id. Where `has_id` is false, the original id is null."""

    number: int
    routing: Routing
    doc_ids: np.ndarray
    has_id: np.ndarray
    marked: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, messages: pa.Table, routing: Routing) -> "Shard":
        """Build a shard from the document messages routed to it."""
        records = unpack(messages, _DOCUMENT_DTYPE)
        texts = unpack_texts(messages)
        rows = pa.table(
            {name: records[name] for name in _DOCUMENT_DTYPE.names} | {"text": texts}
        )
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in rows.column_names]
        )
        columns = [records[name][order.to_numpy()] for name in _DOCUMENT_DTYPE.names]
        return cls(messages["shard"][0].as_py(), routing, *columns, texts.take(order))

    def rows(self) -> np.ndarray:
        """Return a row id for each document that is unique across the corpus."""
        return (self.number << 32) + np.arange(len(self.doc_ids))

    def id_column(self) -> pa.Array:
        """Return the original document ids, including nulls."""
        return pa.array(self.doc_ids, mask=~self.has_id)


def lookup_key_counts(
    replies: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's corpus-wide count and, for duplicate keys, the first row containing it."""
    records = unpack(replies, _KEY_COUNT_DTYPE)
    records = records.take(np.argsort(records["key"]))
    matched, indices = find_sorted_matches(records["key"].copy(), keys)
    counts = np.ones(len(keys), np.int64)
    first_rows = np.zeros(len(keys), np.int64)
    counts[matched], first_rows[matched] = (
        records["count"][indices],
        records["first"][indices],
    )
    return counts, first_rows


def _shuffle_and_apply(
    messages: DataFrame, func: Callable[[pa.Table], Outbox], span: int
) -> DataFrame:
    schema = arrow_schema(MESSAGE_SCHEMA)

    def process_shard(received: pa.Table) -> pa.Table:
        return pa.table(
            func(received).pack(received["shard"][0].as_py(), span), schema=schema
        )

    return messages.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


class ShardedCorpus:
    """Documents partitioned evenly into shards, with a flag on the rows that satisfy `marked`."""

    def __init__(self, docs: DataFrame, marked: Column | bool = False):
        spark = docs.sparkSession
        texts = select_id_and_text(docs, lit(marked).eqNullSafe(True).alias("marked"))
        n_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        min_shards = math.ceil(
            n_bytes / int(spark.conf.get(SHARD_BYTES_SETTING, str(BLOCK_BYTES)))
        )
        n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
        self.routing = routing = Routing.among(
            n_shards, min(n_bytes.bit_length() + _SPARE_KEY_BITS, 63)
        )
        schema = arrow_schema(MESSAGE_SCHEMA)

        def route_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sender = TaskContext.get().partitionId()
            for block in split_batches(batches):
                ids, has_id, is_marked, contents = block.columns
                records = build_records(
                    _DOCUMENT_DTYPE, doc_id=ids, has_id=has_id, marked=is_marked
                )
                outbox = Outbox(
                    records, routing.of_documents(records["doc_id"]), contents
                )
                yield pa.record_batch(
                    outbox.pack(sender, routing.spans[0]), schema=schema
                )

        shard_key = coalesce("doc_id", xxhash64("text"))
        rows = texts.select(shard_key, isnotnull("doc_id"), "marked", "text")
        self._documents = self._deliver(
            rows.mapInArrow(route_documents, MESSAGE_SCHEMA)
        )

    def _deliver(self, messages: DataFrame) -> DataFrame:
        for span in self.routing.spans[1:]:
            messages = _shuffle_and_apply(messages, Outbox.passing_on, span)
        return messages

    def relay(
        self, messages: DataFrame, func: Callable[[pa.Table], Outbox]
    ) -> DataFrame:
        """Apply `func` to each shard's messages, without its documents, and route the output."""
        return self._deliver(_shuffle_and_apply(messages, func, self.routing.spans[0]))

    def send(self, func: Callable[[Shard], Outbox]) -> DataFrame:
        """Apply `func` to each shard and route the output."""
        routing = self.routing
        return self.relay(
            self._documents, lambda documents: func(Shard.of(documents, routing))
        )

    def respond(
        self, messages: DataFrame, func: Callable[[Shard, pa.Table], Outbox]
    ) -> DataFrame:
        """Apply `func` to each shard and its messages, and route the output."""
        span = self.routing.spans[0]

        def apply_and_pack(shard: Shard, received: pa.Table) -> list:
            return func(shard, received).pack(shard.number, span)

        return self._deliver(self.receive(messages, apply_and_pack, MESSAGE_SCHEMA))

    def receive(
        self, messages: DataFrame, func: Callable[[Shard, pa.Table], list], ddl: str
    ) -> DataFrame:
        """Apply `func` to each shard and its messages, returning a DataFrame with schema `ddl`."""
        routing, schema = self.routing, arrow_schema(ddl)

        def process_shard(documents: pa.Table, received: pa.Table) -> pa.Table:
            return pa.table(func(Shard.of(documents, routing), received), schema=schema)

        cogrouped = self._documents.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, ddl)

    def tally(
        self, get_keys: Callable[[Shard], tuple[np.ndarray, np.ndarray | None]]
    ) -> DataFrame:
        """Count keys across the corpus. Each shard gets replies to read with `lookup_key_counts`.

        `get_keys` returns a shard's keys and, if the first occurrence is needed, the row of each.
        Counts are pre-aggregated per shard, so even a key that occurs in every document is sent
        only once per shard.
        """

        def send_partial_counts(shard: Shard) -> Outbox:
            keys, row_ids = get_keys(shard)
            order = np.argsort(keys)
            runs = run_offsets(keys[order])
            distinct = keys[order[runs[:-1]]]
            first_rows = (
                0 if row_ids is None else np.minimum.reduceat(row_ids[order], runs[:-1])
            )
            partials = build_records(
                _KEY_COUNT_DTYPE,
                key=distinct,
                count=np.diff(runs),
                first=first_rows,
                sender=shard.number,
            )
            return Outbox(partials, shard.routing.of_keys(distinct))

        def merge_counts(messages: pa.Table) -> Outbox:
            partials = unpack(messages, _KEY_COUNT_DTYPE)
            partials = partials.take(np.argsort(partials["key"]))
            sizes = np.diff(run_offsets(partials["key"]))
            partials = partials.take(
                np.flatnonzero(np.repeat(sizes > 1, sizes) | (partials["count"] > 1))
            )
            runs = run_offsets(partials["key"])
            replies = build_records(
                _KEY_COUNT_DTYPE,
                key=partials["key"],
                count=np.repeat(list_sums(partials["count"], runs), np.diff(runs)),
                first=np.repeat(
                    np.minimum.reduceat(partials["first"], runs[:-1]), np.diff(runs)
                ),
            )
            return Outbox(replies, partials["sender"])

        return self.relay(self.send(send_partial_counts), merge_counts)
