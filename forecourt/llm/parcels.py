"""Batch many small records into a few Spark rows.

One row per record is too expensive for operators that emit a record per word. Instead, all records
sent from one corpus shard to another are packed into one message row, compressed in columnar order.

With millions of shards, nearly every record would need its own message. At that scale, messages are
routed over multiple hops: each hop resolves one digit of the destination shard ID, and the
intermediate shard repacks the records.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from forecourt.llm.arrays import lengths_to_offsets, run_offsets, mix64
from forecourt.llm.texts import to_binary_array, to_byte_buffers

MESSAGE_SCHEMA = "shard int, records binary, addresses binary, texts binary"

# Maximum number of messages a shard sends per hop.
FAN_OUT = 1 << 14

_ADDRESS_DTYPE = np.dtype([("receiver", "i4"), ("length", "i4")])


@dataclass(frozen=True)
class Routing:
    """Assigns documents and keys to `count` shards and defines the hops between shards.

    `spans` gives the size of the contiguous shard ranges for each hop. After a hop, a message is in
    the same range as its destination.
    """

    count: int
    key_bits: int
    spans: tuple[int, ...]

    @classmethod
    def among(cls, count: int, key_bits: int) -> "Routing":
        """Create a routing with the fewest hops that `FAN_OUT` allows."""
        num_hops = math.ceil(math.log(count, FAN_OUT)) or 1
        base = math.ceil(count ** (1 / num_hops))
        return cls(
            count, key_bits, tuple(base**hop for hop in reversed(range(num_hops)))
        )

    def of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the shard ID for each document."""
        return (mix64(doc_ids) % np.uint64(self.count)).astype(np.int32)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Mix and truncate hashes to a key width suited to the corpus size. Keys may collide."""
        return mix64(hashes) >> np.uint64(64 - self.key_bits)

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID for each key."""
        return (keys // np.uint64(2**self.key_bits // self.count + 1)).astype(np.int32)


def build_records(layout: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field must be an array; omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


class Outbox(NamedTuple):
    """Outgoing records, each with a destination shard ID and an optional text payload."""

    records: np.ndarray
    receivers: np.ndarray
    texts: pa.Array | None = None

    def pack(self, sender: int, span: int) -> list:
        """Build the message columns for a hop that ends within `span` shards of each destination."""
        next_hops = self.receivers // span * span + sender % span
        order = np.argsort(next_hops, kind="stable")
        boundaries = run_offsets(next_hops[order])
        compress = zstandard.ZstdCompressor(level=1).compress

        def compress_columnar(records: np.ndarray) -> list[bytes]:
            byte_planes = (
                records.take(order)
                .view(np.uint8)
                .reshape(len(order), records.itemsize)
                .T
            )
            return [
                compress(byte_planes[:, a:b].copy())
                for a, b in pairwise(boundaries.tolist())
            ]

        addresses = texts = [None] * (len(boundaries) - 1)
        if self.texts is not None:
            data, offsets = to_byte_buffers(self.texts.take(order))
            texts = [
                compress(data[a:b]) for a, b in pairwise(offsets[boundaries].tolist())
            ]
        if self.texts is not None or span > 1:
            lengths = (
                0 if self.texts is None else np.diff(to_byte_buffers(self.texts)[1])
            )
            addresses = compress_columnar(
                build_records(_ADDRESS_DTYPE, receiver=self.receivers, length=lengths)
            )
        return [
            next_hops[order[boundaries[:-1]]].astype(np.int32),
            compress_columnar(self.records),
            addresses,
            texts,
        ]

    @classmethod
    def passing_on(cls, messages: pa.Table) -> "Outbox":
        """Unpack in-transit messages into an outbox for forwarding."""
        receivers = unpack(messages, _ADDRESS_DTYPE, "addresses")["receiver"]
        total_bytes = sum(
            map(zstandard.frame_content_size, messages["records"].to_numpy())
        )
        records = unpack(messages, np.dtype(f"V{total_bytes // len(receivers)}"))
        return cls(
            records,
            receivers,
            None if messages["texts"].null_count else unpack_texts(messages),
        )


def _decompress_column(column: pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, column.to_numpy())


def unpack(messages: pa.Table, layout: np.dtype, column: str = "records") -> np.ndarray:
    """Deserialize the records from all messages into one array."""
    byte_planes = [
        np.frombuffer(raw, np.uint8).reshape(
            layout.itemsize, len(raw) // layout.itemsize
        )
        for raw in [b"", *_decompress_column(messages[column])]
    ]
    return np.hstack(byte_planes).T.copy().reshape(-1).view(layout)


def unpack_texts(messages: pa.Table) -> pa.Array:
    """Deserialize the texts from all messages, in record order."""
    data = np.frombuffer(b"".join(_decompress_column(messages["texts"])), np.uint8)
    return to_binary_array(
        data,
        lengths_to_offsets(unpack(messages, _ADDRESS_DTYPE, "addresses")["length"]),
    )
