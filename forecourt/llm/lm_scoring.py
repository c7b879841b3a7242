"""Text log-probability scoring with a subword self-attention model and a word unigram baseline.

Both models are trained on every token of the training documents. The network uses local SGD: in
each of a few phases, every partition trains its own replica on the next subset of its documents,
and Spark averages the replicas. Early phases are short, so that the replicas are synchronised
before they can diverge far.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import list_sums
from forecourt.llm.attention import Attention, Trainer, Windows
from forecourt.llm.subwords import SMOOTHING_PSEUDOCOUNT, EncodedCorpus
from forecourt.llm.texts import split_batches, to_byte_buffers, map_blocks

_PHASE_BOUNDARIES = (0, 1, 4, 16, 64)
_PHASE_LEARNING_RATES = (0.03, 0.02, 0.01, 0.005)
# Averaging many replicas that were each trained on little data would make little progress.
_MIN_WORDS_PER_REPLICA = 2_000_000
_FIXED_POINT_SCALE = 2.0**16
_VECTOR_SLICES = 32


@dataclass(frozen=True)
class TextModel:
    """The network and its subword-to-symbol mapping, sized by the vocabulary and not the corpus.

    Only subwords unseen in training share a symbol. `log_shares` holds the log probability of each
    subword given its symbol.
    """

    id_type: np.dtype
    symbol_of: np.ndarray
    log_shares: np.ndarray
    network: Attention
    parameters: np.ndarray
    seen_windows: int = 0

    def windows(self, texts: pa.Array) -> Windows:
        """Convert encoded texts to input windows for the network."""
        ids, offsets = _unpack_token_ids(texts, self.id_type)
        return Windows.of(
            self.symbol_of.take(ids), np.diff(offsets), end=self.symbol_of[-1]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the log10 probability of each encoded text, including its end token."""
        ids, offsets = _unpack_token_ids(texts, self.id_type)
        subword_log_probs = (
            list_sums(self.log_shares.take(ids), offsets) + self.log_shares[-1]
        )
        return (
            self.network.score(self.parameters, self.windows(texts)) + subword_log_probs
        ) / math.log(10)


def _unpack_token_ids(
    texts: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    return data.view(id_type), offsets // id_type.itemsize


def _sum_over_partitions(
    texts: DataFrame,
    partition_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the per-partition integer vectors from `partition_fn`, reducing slices in parallel."""

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(block["text"] for block in split_batches(batches))
        parts = [
            vector[slice_id::_VECTOR_SLICES].tobytes()
            for slice_id in range(_VECTOR_SLICES)
        ]
        yield pa.record_batch([np.arange(_VECTOR_SLICES), parts], ["slice", "part"])

    def sum_slice(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch["part"].to_pylist())
        total = sum(np.frombuffer(part, np.int64) for part in parts)
        yield pa.record_batch([list(key), [total.tobytes()]], ["slice", "part"])

    ddl = "slice bigint, part binary"
    vector = np.zeros(size, np.int64)
    sums = (
        texts.select("text")
        .mapInArrow(emit_slices, ddl)
        .groupBy("slice")
        .applyInArrow(sum_slice, ddl)
    )
    for slice_id, part in sums.collect():
        vector[slice_id::_VECTOR_SLICES] = np.frombuffer(part, np.int64)
    return vector


def _unigram_model(texts: DataFrame, corpus: EncodedCorpus, seed: int) -> TextModel:
    id_type = corpus.id_type
    vocab_size = corpus.end + 1

    def count_tokens(blocks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for block in blocks:
            counts += np.bincount(
                _unpack_token_ids(block, id_type)[0], minlength=vocab_size
            )
            counts[-1] += len(block)
        return counts

    counts = _sum_over_partitions(texts, count_tokens, vocab_size)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    token_to_symbol = np.minimum(ranks, np.count_nonzero(counts)).astype(np.int32)
    symbol_counts = np.bincount(token_to_symbol, counts + SMOOTHING_PSEUDOCOUNT)
    log_shares = np.log(
        (counts + SMOOTHING_PSEUDOCOUNT) / symbol_counts[token_to_symbol]
    )
    network = Attention(symbol_counts)
    return TextModel(
        id_type, token_to_symbol, log_shares, network, network.initial_parameters(seed)
    )


def _train_phase(texts: DataFrame, model: TextModel, learning_rate: float) -> TextModel:
    """Train one replica per partition and average the parameters, weighted by window count."""

    def train_replica(blocks: Iterator[pa.Array]) -> np.ndarray:
        trainer = Trainer(
            model.network, model.parameters, learning_rate, model.seen_windows
        )
        for block in blocks:
            trainer.learn(model.windows(block))
        # Integer sums are order-independent, so fixed-point values keep training reproducible.
        fixed_point = np.rint(trainer.parameters * _FIXED_POINT_SCALE).astype(np.int64)
        return np.append(fixed_point, 1) * trainer.rows

    sums = _sum_over_partitions(texts, train_replica, len(model.parameters) + 1)
    if not sums[-1]:
        return model
    mean = (sums[:-1] / sums[-1] / _FIXED_POINT_SCALE).astype(np.float32)
    return replace(
        model, parameters=mean, seen_windows=model.seen_windows + int(sums[-1])
    )


def train_text_model(
    corpus: EncodedCorpus, *, epochs: int = 1, seed: int = 0
) -> TextModel:
    """Train the network on all tokens of the corpus's training documents for `epochs` passes.

    Every subword seen in training gets its own weights. With no training data, the model assigns
    equal probability to all subwords.
    """
    texts = corpus.texts.filter("learned")
    model = _unigram_model(texts, corpus, seed)
    (num_words,) = texts.agg(zeroifnull(F.sum("n_words"))).first()
    texts = texts.coalesce(num_words // _MIN_WORDS_PER_REPLICA or 1)
    for epoch in range(epochs):
        bucket = pmod(
            xxhash64("doc_id", lit(seed), lit(epoch)), lit(_PHASE_BOUNDARIES[-1])
        )
        for (start, stop), learning_rate in zip(
            pairwise(_PHASE_BOUNDARIES), _PHASE_LEARNING_RATES
        ):
            model = _train_phase(
                texts.filter(bucket.between(start, stop - 1)), model, learning_rate
            )
    return model


def score_texts(corpus: EncodedCorpus, model: TextModel) -> DataFrame:
    """Return each row's `doc_id`, log10 probability `score` over `n_subwords`, and a baseline.

    The baseline `base_score` is the unigram log10 probability of the row's `n_tokens` tokens (its
    words and the end token), with add-0.1 smoothing and one slot for all out-of-vocabulary words.
    `n_known` of those tokens occur among the `train_tokens` of the corpus's training documents.

    A null or empty text is just the end token. Rows are scored independently, regardless of id.
    """
    aggregates = [
        count("*"),
        *(zeroifnull(F.sum(name)) for name in ("n_words", "novelty")),
    ]
    num_docs, num_words, distinct_words = (
        corpus.texts.filter("learned").agg(*aggregates).first()
    )
    smoothed_total = (
        num_words
        + num_docs
        + SMOOTHING_PSEUDOCOUNT * (round(distinct_words) + bool(num_docs) + 1)
    )
    num_tokens = col("n_words") + 1
    log_counts = col("log_counts") + math.log10(num_docs + SMOOTHING_PSEUDOCOUNT)
    baseline = corpus.texts.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (col("known_words") + int(bool(num_docs))).alias("n_known"),
        lit(num_words + num_docs).cast("bigint").alias("train_tokens"),
        (log_counts - num_tokens * math.log10(smoothed_total)).alias("base_score"),
        (floor(length("text") / corpus.id_type.itemsize) + 1).alias("n_subwords"),
        "text",
    )
    ddl = ", ".join([*map(" ".join, baseline.drop("text").dtypes), "score double"])
    scored = map_blocks(
        baseline, lambda block: [*block.columns[:-1], model.score(block["text"])], ddl
    )
    return scored.select(*baseline.columns[:5], "score", "n_subwords")
