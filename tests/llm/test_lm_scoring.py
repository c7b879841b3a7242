"""Tests for attention network properties, the unigram baseline and held-out text scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from forecourt.llm.attention import STRIDE, Attention, Trainer, Windows
from forecourt.llm.lm_scoring import score_texts, train_text_model
from forecourt.llm.subwords import SubwordTokenizer, encode_corpus
from tests.llm.corpus import make_documents, make_edge_case_texts, prose
from tests.support import assert_rows_equal

VOCAB_SIZE = 30
NETWORK = Attention(1 / np.arange(1.0, VOCAB_SIZE + 1))
PARAMETERS = 3 * NETWORK.initial_parameters(0).astype(np.float64)


def make_windows(*texts):
    return Windows.of(
        np.concatenate(texts), np.array([len(text) for text in texts]), end=0
    )


def token_log_likelihoods(text):
    windows = make_windows(text)
    return NETWORK.log_likelihoods(PARAMETERS, windows.inputs, windows.targets).ravel()


def test_overlapping_windows_predict_each_token_once():
    texts = [np.arange(1, size + 1) for size in (0, STRIDE - 1, STRIDE, 3 * STRIDE + 2)]
    windows = make_windows(*texts)
    assert windows.targets[windows.targets >= 0].tolist() == [
        n for t in texts for n in (*t, 0)
    ]
    targets = windows.end_to_end()[1]
    assert (
        targets[targets >= 0].tolist() == windows.targets[windows.targets >= 0].tolist()
    )
    assert windows.inputs[-2].tolist() == list(range(STRIDE, 3 * STRIDE))


def test_next_token_probabilities_sum_to_one():
    context = np.random.default_rng(1).integers(VOCAB_SIZE, size=STRIDE + 3)
    total = sum(
        np.exp(token_log_likelihoods(np.append(context, token))[len(context)])
        for token in range(VOCAB_SIZE)
    )
    assert total == pytest.approx(1)


def test_token_affects_only_later_tokens_within_its_windows():
    text = np.random.default_rng(2).integers(1, VOCAB_SIZE, size=4 * STRIDE)
    perturbed = np.where(np.arange(len(text)) == STRIDE + 4, 0, text)
    affected = np.flatnonzero(
        abs(token_log_likelihoods(text) - token_log_likelihoods(perturbed)) > 1e-12
    )
    assert affected.tolist() == list(range(STRIDE + 4, 3 * STRIDE))


def test_scores_are_independent_of_batching():
    rng = np.random.default_rng(3)
    texts = [rng.integers(VOCAB_SIZE, size=size) for size in (5, 0, STRIDE, 9000, 40)]
    unbatched_scores = [token_log_likelihoods(text).sum() for text in texts]
    assert NETWORK.score(PARAMETERS, make_windows(*texts)) == pytest.approx(
        unbatched_scores
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    windows = make_windows(
        rng.integers(VOCAB_SIZE, size=70), rng.integers(VOCAB_SIZE, size=3)
    )
    gradient = np.zeros_like(PARAMETERS)
    NETWORK.log_likelihoods(PARAMETERS, *windows.end_to_end(), gradient)
    for direction in rng.normal(size=(10, len(PARAMETERS))):
        perturbed = [PARAMETERS + step * direction for step in (1e-6, -1e-6)]
        f_plus, f_minus = (
            NETWORK.log_likelihoods(params, *windows.end_to_end()).sum()
            for params in perturbed
        )
        assert gradient @ direction == pytest.approx(
            (f_plus - f_minus) / 2e-6, rel=1e-4
        )


def test_attention_learns_context_beyond_previous_token():
    rng = np.random.default_rng(5)

    def make_two_symbol_windows(count):
        return make_windows(
            *(rng.choice(rng.integers(1, 9, 2), 63) for _ in range(count))
        )

    trainer = Trainer(NETWORK, NETWORK.initial_parameters(0), rate=0.03)
    trainer.learn(make_two_symbol_windows(20_000))
    # A bigram model would have a cross-entropy of about 1.5 nats per token.
    assert (
        NETWORK.score(trainer.parameters, make_two_symbol_windows(100)).mean() / 64
        > -1.0
    )


def test_subword_tokenization_round_trips():
    tokenizer = SubwordTokenizer()
    words = ["don't", "é \U0001f600", "<|endoftext|>", "z" * 5000, "1,5."]
    subword_by_id = {rank: subword for subword, rank in tokenizer.ranks.items()}
    encoded = [
        np.frombuffer(ids, tokenizer.id_type)
        for ids in tokenizer.split(pa.array(words)).to_pylist()
    ]
    assert [b"".join(map(subword_by_id.get, ids)).decode() for ids in encoded] == [
        f" {w}" for w in words
    ]


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def expected_baseline(rows, training):
    counts = Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


@pytest.fixture(scope="module")
def training():
    rng = random.Random(12)
    return [
        *enumerate([prose(rng, 300) for _ in range(200)] + make_edge_case_texts(rng)),
        (None, "a"),
        (7, "a"),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_text_model(encode_corpus(make_documents(spark, training)))


def test_baseline_matches_unigram_reference(spark, spread_out, model, training):
    held_out = [
        (7, "a"),
        (None, "KA unseen unseen"),
        (-1, prose(random.Random(13), 900)),
    ]
    docs = make_documents(spark, [*held_out, *((*row, "learn") for row in training)])
    scores_df = score_texts(encode_corpus(docs, col("lang") == "learn"), model)
    assert_rows_equal(
        scores_df.drop("score", "n_subwords"),
        expected_baseline(training + held_out, training),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_held_out_text_scores_higher_than_scrambled_or_foreign_text(spark, model):
    rng = random.Random(14)
    text = prose(rng, 500)
    negatives = [
        "".join(rng.sample(text, len(text))),
        prose(rng, 500, "cc")[: len(text)],
    ]
    corpus = encode_corpus(make_documents(spark, [text, *negatives]))
    held_out_row, *negative_rows = (
        score_texts(corpus, model).orderBy("doc_id").collect()
    )
    assert all(row.score < 1.5 * held_out_row.score for row in negative_rows)
    # The generated text has a base-10 entropy of 2.7 per word.
    assert -4.0 < held_out_row.score / 500 < -2.6


def test_training_is_deterministic(spark, model, training):
    retrained = train_text_model(encode_corpus(make_documents(spark, training[::-1])))
    assert np.array_equal(retrained.parameters, model.parameters)


def test_subwords_in_large_vocabulary_do_not_share_weights(spark):
    ranks = SubwordTokenizer().ranks
    words = sorted(
        w for w in ranks if w[:1] == b" " and w[1:].isalpha() and w.islower()
    )[:6000]
    texts = [b"".join(words[i : i + 100]).decode() for i in range(0, len(words), 100)]
    model = train_text_model(encode_corpus(make_documents(spark, texts)))
    ids = np.sort([ranks[word] for word in words]).astype(model.id_type)
    assert np.bincount(model.symbol_of)[model.symbol_of[ids]].tolist() == [1] * 6000
    # Both subwords have the same frequency, so any score difference comes from the network.
    score_a, score_b = model.score(pa.array([ids[[i, 0]].tobytes() for i in (-1, -2)]))
    assert abs(score_a - score_b) > 1e-4


def test_empty_training_set_yields_uniform_model(spark):
    rows = [(1, "ka to"), (2, None)]
    corpus = encode_corpus(make_documents(spark, rows), learned=False)
    scores_df = score_texts(corpus, train_text_model(corpus))
    assert_rows_equal(
        scores_df.drop("score", "n_subwords"), expected_baseline(rows, [])
    )
    for row in scores_df.collect():
        assert row.score == pytest.approx(
            -row.n_subwords * math.log10(SubwordTokenizer().end + 1)
        )
