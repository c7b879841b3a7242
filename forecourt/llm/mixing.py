"""Upsample and downsample documents so that each source meets its target share of a training mix.

A source's sampling rate is its target word count divided by its actual word count. Each document is
emitted floor(rate) times, plus once more with probability equal to the fractional part. The random
draw is a hash of the document ID and a seed, so it is deterministic across reruns and task retries.
With a few long documents, a single sample can be far from the target, so several seeds are tried
and each source uses the one with the smallest error.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.tables import find_hot_keys, salted_join, store
from forecourt.llm.texts import WORD_PATTERN
from forecourt.operators.joins import fits_broadcast
from forecourt.operators.ranking import add_row_number
from forecourt.session import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default_weight` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered_df = add_row_number(sources, [asc_nulls_last("source")], "place")
        weight_index = pmod(col("place") - 1, lit(len(weights))).cast("int")
        return numbered_df.withColumn("weight", lit(list(weights))[weight_index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across sources by weight.

    Each source's sampling rate is capped at `max_rate`. Any shortfall is redistributed to the other
    sources by weight, or left unfilled if they are capped too. A weight of 0 excludes a source.
    `draws` seeds are tried, starting at `seed`; with 1, all sampling decisions are independent.
    """

    weigh: Weighting
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0
    draws: int = 32


def _with_sampling_columns(docs: DataFrame) -> DataFrame:
    """Select `source`, word count (`size`), sampling hash (`lot`) and the full row (`document`)."""
    return docs.select(
        "source",
        zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        xxhash64(coalesce(col("doc_id").cast("string"), "text")).alias("lot"),
        struct("*").alias("document"),
    )


def _sample_copy_count(seed: Column) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64("lot", seed.cast("bigint")), 11) / 2.0**53
    )
    return floor("rate") + (uniform_draw < col("rate") % 1).cast("int")


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join documents to `sources` with a broadcast join if it fits, or a salted join otherwise."""
    join_keys = {
        "source_hash": xxhash64("source"),
        "source_key": coalesce(concat(lit("="), "source"), lit("")),
    }
    docs = docs.withColumns(join_keys)
    sources = sources.withColumns(join_keys).drop("source")
    if fits_broadcast(sources):
        return docs.join(broadcast(sources), list(join_keys))
    counts_by_hash = sources.groupBy("source_hash").agg(F.sum("rows").alias("rows"))
    hot_keys = find_hot_keys(counts_by_hash, "source_hash", "rows")
    return salted_join(docs, sources, list(join_keys), hot_keys, spread_by="lot")


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Find the words per unit weight that fill the budget, iterating until no new source is capped."""
    scale = 0.0
    capacity = col("source_size") * float(config.max_rate)
    while True:
        is_capped = capacity <= col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 15)"))),
        ).first()
        if not uncapped_weight:
            return scale
        next_scale = (
            config.budget * total_size - config.max_rate * capped_size
        ) / float(uncapped_weight)
        if next_scale <= scale:
            return scale
        scale = next_scale


def compute_source_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `rows`, `source_size` (words), `weight`, `target`, `rate` and `seed` per `source`."""
    doc_sizes = store(_with_sampling_columns(docs).drop("document"), "document-sizes")
    source_sizes = doc_sizes.groupBy("source").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources = materialize(config.weigh(materialize(source_sizes)))
    capacity = col("source_size") * float(config.max_rate)
    target = least(capacity, col("weight") * _words_per_weight(sources, config))
    rate = zeroifnull(try_divide(target, col("source_size")))
    sources = sources.withColumns({"target": target, "rate": rate})

    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(F.sum(col("size") * _sample_copy_count(seed)) - col("target"))
        return struct(abs_error.alias("miss"), seed.alias("seed"))

    seed_errors = array(
        *[evaluate_seed(lit(config.seed + draw)) for draw in range(config.draws)]
    )
    best_seed = array_min(seed_errors)["seed"].alias("seed")
    return materialize(
        _join_sources(doc_sizes, sources).groupBy(*sources.columns).agg(best_seed)
    )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `copies` and the full `document` per row.

    Also requires a `source` column, where null is treated as its own source. A source with no words
    has a target of 0 and gets no copies. Duplicate rows are counted separately. Rows with the same
    ID share a random draw; if the ID is null, the text is hashed instead.
    """
    copies = _sample_copy_count(col("seed")).alias("copies")
    docs_with_rates = _join_sources(
        _with_sampling_columns(docs), compute_source_rates(docs, config)
    )
    return docs_with_rates.select(
        "document.doc_id", "size", "source_size", "target", copies, "document"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus by replicating each row according to `allocate_copies`.

    Copies are numbered from 1 in `copy`, overwriting it if present. Other columns are preserved.
    """
    exploded_copies = posexplode(array_repeat(lit(True), col("copies").cast("int")))
    replicated_df = allocate_copies(docs, config).select("document", exploded_copies)
    numbered_doc = col("document").withField("copy", col("pos") + 1)
    return replicated_df.select(numbered_doc.alias("document")).select("document.*")
