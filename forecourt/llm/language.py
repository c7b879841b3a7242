"""Language identification with per-language proportions, after Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed byte n-grams, estimated from all labelled documents. A
document is modelled as a mixture of languages. Expectation-maximisation (EM) estimates the
proportions, and a language is added only if it improves the log-likelihood by more than a penalty,
so that a few foreign-looking words do not make a text multilingual.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from forecourt.llm.texts import (
    split_batches,
    to_byte_buffers,
    select_id_and_text,
    map_blocks,
)
from forecourt.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NGRAM_ORDERS = (2, 4)
_SMOOTHING = 0.01
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """N-gram likelihoods, with one row per feature and one column per entry in `languages`."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram features and counts, mapping ASCII non-letters to zero."""
    byte_map = np.array(
        [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint8
    )
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    data = byte_map[data].tobytes()
    masks = np.array([[256**order - 1] for order in _NGRAM_ORDERS], np.uint32)
    salts = np.array([[order << 29] for order in _NGRAM_ORDERS], np.uint32)
    for start, stop in pairwise(offsets.tolist()):
        padded = b"\0" + data[start:stop] + b"\0\0\0"
        ngrams = np.ndarray(stop - start + 1, "<u4", padded, strides=1).copy() & masks
        hashed = (ngrams + salts)[ngrams != 0] * np.uint32(
            0x9E3779B1
        ) >> 32 - _FEATURE_BITS
        yield np.unique(hashed, return_counts=True)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language within one partition."""
    totals = {}
    for block in split_batches(batches):
        for lang, (features, counts) in zip(
            block["lang"].to_pylist(), _extract_features(block["text"])
        ):
            if lang not in totals:
                _validate_language_count(len(totals) + 1)
                totals[lang] = np.zeros(1 << _FEATURE_BITS, np.int64)
            totals[lang][features] += counts
    for lang, counts in totals.items():
        observed = np.flatnonzero(counts)
        columns = [pa.repeat(lang, len(observed)), observed, counts[observed]]
        yield pa.record_batch(columns, ["lang", "feature", "n"])


def _validate_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` must not have more than {MAX_LANGUAGES} different values"
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Estimate n-gram likelihoods from all rows with a `lang` and a `text` containing a letter.

    The model uses half a megabyte per language, regardless of corpus size. Each language is
    smoothed towards the mean of all languages, so an unseen n-gram favours none of them.
    """
    labelled = docs.select(col("lang").cast("string"), "text")
    labelled = labelled.filter(isnotnull("lang") & _has_letter())
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    profiles = materialize(
        totals.groupBy("lang").agg(collect_list(struct("feature", "n")).alias("counts"))
    )
    _validate_language_count(profiles.count())
    table = (
        profiles.select("lang", "counts.feature", "counts.n").toArrow().sort_by("lang")
    )
    likelihoods = np.zeros((1 << _FEATURE_BITS, len(table)), np.float32)
    for lang_index, (features, counts) in enumerate(zip(table["feature"], table["n"])):
        counts = counts.values.to_numpy()
        likelihoods[features.values.to_numpy(), lang_index] = counts / counts.sum()
    likelihoods += (
        _SMOOTHING * likelihoods.sum(axis=1, keepdims=True) / max(len(table), 1) + 1e-9
    )
    return LanguageModel(tuple(table["lang"].to_pylist()), likelihoods)


def fit_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture of the columns to `counts` by EM; return its proportions and log-likelihood."""
    weights = counts / counts.sum()
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(_MAX_ITERATIONS):
        previous = proportions
        proportions = previous * (weights / likelihoods.dot(previous)).dot(likelihoods)
        if max(abs(proportions - previous).tolist()) < _CONVERGENCE_TOLERANCE:
            break
    return proportions, float(counts.dot(np.log(likelihoods.dot(proportions))))


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> list[tuple[float, int]]:
    """Select languages greedily and return (proportion, column index) pairs, largest first.

    Languages are tried in order of their share in the full mixture, and added if the log-likelihood
    gain exceeds the penalty. The full mixture is an upper bound for any subset, so the search stops
    once the remaining gain is within one penalty.
    """
    total = float(counts.sum())
    min_gain = len(_NGRAM_ORDERS) * math.log(total + 1) + penalty * total
    full_mixture, upper_bound = fit_proportions(likelihoods, counts)
    primary, *candidates = np.argsort(-full_mixture, kind="stable").tolist()
    selected, shares, best_loglik = (
        [primary],
        [1.0],
        float(counts.dot(np.log(likelihoods[:, primary]))),
    )
    for candidate in candidates:
        if upper_bound - best_loglik <= min_gain:
            break
        proportions, loglik = fit_proportions(
            likelihoods[:, [*selected, candidate]], counts
        )
        if loglik - best_loglik > min_gain:
            selected, shares, best_loglik = (
                [*selected, candidate],
                proportions.tolist(),
                loglik,
            )
    return sorted(
        (
            (share / sum(shares), lang_index)
            for share, lang_index in zip(shares, selected)
        ),
        reverse=True,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 0.02
) -> DataFrame:
    """Return each row's `doc_id`, primary language `lang_pred`, that language's share as `score`,
    and all detected `languages` as (lang, share), largest first.

    Each additional language must gain `penalty` nats per n-gram, plus a term logarithmic in the
    text length. Only the text is used, so null and duplicate ids do not affect the result.
    Ties are broken by language name. A text without letters is labelled `und` with a score of 0,
    as is every text if the model has no languages.
    """

    def predict_mixtures(block: pa.RecordBatch) -> list:
        mixtures = []
        for features, counts in _extract_features(block["text"]):
            selected = []
            if len(features) and model.languages:
                likelihoods = model.likelihoods.take(features, axis=0)
                selected = _select_languages(
                    likelihoods, counts.astype(np.float32), penalty
                )
            mixtures.append(
                [(model.languages[lang_index], share) for share, lang_index in selected]
            )
        return [block["doc_id"], mixtures]

    text_or_empty = when(_has_letter(), col("text")).otherwise("")
    texts = select_id_and_text(docs).withColumn("text", text_or_empty)
    ddl = "doc_id bigint, languages array<struct<lang: string, share: double>>"
    primary = get("languages", 0)
    return map_blocks(texts, predict_mixtures, ddl).select(
        "doc_id",
        coalesce(primary["lang"], lit(UNDETERMINED)).alias("lang_pred"),
        zeroifnull(primary["share"]).alias("score"),
        "languages",
    )
