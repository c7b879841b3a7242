"""Encode a corpus as subword ids, with per-document statistics from corpus-wide word counts.

Each shard routes its distinct words by hash to the shards that own them. The owner counts and
tokenizes each word once, and returns both results to every requesting shard. The word vocabulary is
thus never collected in one place, and even the most frequent word costs only one record per shard.
"""

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

from forecourt.llm.arrays import list_sums, lengths_to_offsets
from forecourt.llm.parcels import Outbox, build_records, unpack, unpack_texts
from forecourt.llm.shards import Shard, ShardedCorpus
from forecourt.llm.tables import store
from forecourt.llm.texts import Words, to_binary_array, to_byte_buffers, hash_texts

SMOOTHING_PSEUDOCOUNT = 0.1

# BPE merging takes quadratic time, so very long words are tokenized in chunks.
_PIECE_PATTERN = r" ?[^ ]{1,100}| "
_WORD_DTYPE = np.dtype([("sender", "i4"), ("place", "i4"), ("count", "i8")])
_ENCODED_SCHEMA = (
    "doc_id bigint, learned boolean, n_words bigint, known_words bigint, log_counts double,"
    " novelty double, text binary"
)


class SubwordTokenizer:
    """A BPE tokenizer loaded from a ranks file. The id after the last rank marks end of text."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
        with open(path, "rb") as lines:
            entries = map(bytes.split, lines)
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end = len(self.ranks)
        self.id_type = np.min_scalar_type(self.end)
        self._sizes = np.array(
            [len(token) for token in sorted(self.ranks, key=self.ranks.get)]
        )
        self._encoding = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def split(self, words: pa.Array) -> pa.Array:
        """Tokenize each word with a leading space, returning its ids packed as `id_type` bytes."""
        self._encoding = self._encoding or tiktoken.Encoding(
            "subwords",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        data, offsets = to_byte_buffers(words)
        prefixed = np.insert(data, offsets[:-1], ord(" ")).tobytes()
        # Replace each invalid UTF-8 byte with a question mark to preserve byte offsets.
        text = (
            prefixed.decode(errors="surrogateescape").encode(errors="replace").decode()
        )
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.id_type
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._sizes[ids]), offsets + np.arange(len(offsets))
        )
        return to_binary_array(ids, bounds * ids.itemsize)


@dataclass(frozen=True)
class EncodedCorpus:
    """A stored table whose `text` holds each document's subword ids, packed as `id_type` bytes.

    `learned` flags the training documents, whose words were counted. Of a text's `n_words`,
    `known_words` have a nonzero count. `log_counts` sums log10(count + `SMOOTHING_PSEUDOCOUNT`)
    over all its words. `novelty` sums their inverse counts; its total over the training documents
    is the number of distinct words.
    """

    texts: DataFrame
    end: int
    id_type: np.dtype


def _send_word_requests(shard: Shard) -> Outbox:
    words = Words.of(shard.texts)
    vocab = words.vocabulary
    train_ids = words.ids[np.repeat(shard.marked, words.lengths)]
    counts = np.bincount(train_ids, minlength=len(vocab))
    requests = build_records(
        _WORD_DTYPE, count=counts, place=np.arange(len(counts)), sender=shard.number
    )
    return Outbox(
        requests, shard.routing.of_keys(shard.routing.keys(hash_texts(vocab))), vocab
    )


def _count_and_tokenize(parcels: pa.Table, tokenizer: SubwordTokenizer) -> Outbox:
    replies = unpack(parcels, _WORD_DTYPE)
    words = unpack_texts(parcels).dictionary_encode()
    word_ids = words.indices.to_numpy()
    replies["count"] = np.bincount(word_ids, replies["count"])[word_ids]
    return Outbox(
        replies, replies["sender"], tokenizer.split(words.dictionary).take(word_ids)
    )


def _encode(shard: Shard, parcels: pa.Table) -> list:
    words = Words.of(shard.texts)
    replies = unpack(parcels, _WORD_DTYPE)
    order = np.argsort(replies["place"])
    counts = replies["count"][order]
    encoded_words = unpack_texts(parcels).take(order)
    ids, offsets = to_byte_buffers(encoded_words.take(words.ids))
    word_stats = [
        np.sign(counts),
        np.log10(counts + SMOOTHING_PSEUDOCOUNT),
        1 / np.maximum(counts, 1),
    ]
    doc_stats = [list_sums(values[words.ids], words.offsets) for values in word_stats]
    texts = to_binary_array(ids, offsets[words.offsets])
    return [shard.id_column(), shard.marked, words.lengths, *doc_stats, texts]


def encode_corpus(
    docs: DataFrame, learned: Column | bool = True, vocabulary_path: str | None = None
) -> EncodedCorpus:
    """Encode every document, and count words in the training documents selected by `learned`.

    Words are split on ASCII whitespace, with A to Z lowercased. `vocabulary_path` is a `.tiktoken`
    file readable by the driver; it defaults to the multilingual vocabulary in `TOKENIZER_DIR`.
    Duplicate rows are counted each time, and a null condition is treated as false.
    """
    corpus = ShardedCorpus(docs, learned)
    tokenizer = SubwordTokenizer(vocabulary_path)
    requests = corpus.send(_send_word_requests)
    replies = corpus.relay(
        requests, lambda parcels: _count_and_tokenize(parcels, tokenizer)
    )
    texts = store(corpus.receive(replies, _encode, _ENCODED_SCHEMA), "encoded-texts")
    return EncodedCorpus(texts, tokenizer.end, tokenizer.id_type)
