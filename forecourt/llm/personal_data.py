"""Detect personal data (PII) by format matching, then by bootstrapping context patterns.

Well-formed addresses and numbers are the seeds. The words around a mention are its patterns, as in
"call me on _". Patterns and instances form a bipartite graph that is scored iteratively: a pattern
is scored by the instances that fill its slot, over all its occurrences in the corpus, and an
instance gets the decayed score of its best pattern. Reliable patterns thus discover identifiers in
unseen formats, which support further patterns. See Pantel and Pennacchiotti, "Espresso" (2006).
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_or,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from forecourt.llm.identifiers import (
    KINDS,
    candidate_spans,
    may_contain_identifier,
    seed_spans,
    word_spans,
)
from forecourt.llm.tables import store
from forecourt.llm.texts import Words, select_id_and_text, map_blocks
from forecourt.operators.joins import lookup
from forecourt.session import materialize

# Pattern templates, as word offsets before and after the slot.
_PATTERN_OFFSETS = ((-1,), (-2, -1), (-1, 1), (1, 2))
_CONTEXT_RADIUS = 2
_PREFILTER_BITS = 24
_DECAY = 0.9

_MENTIONS_SCHEMA = (
    "doc_id bigint, mentions array<struct<"
    "kind: string, start: int, end: int, instance: string, patterns: array<bigint>>>"
)


class _Contexts:
    """Word hashes for a batch of texts, zero-padded at the text boundaries."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.starts = (
            lengths_to_offsets(words.lengths + _CONTEXT_RADIUS) + _CONTEXT_RADIUS
        )
        self.slots = concat_ranges(self.starts[:-1], words.lengths)
        self.hashes = np.zeros(self.starts[-1], np.uint64)
        self.hashes[self.slots] = words.hashes()

    def patterns(self, first: np.ndarray, last: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each template's pattern hashes for the slots spanning words `first` to `last`."""
        for template_id, offsets in enumerate(_PATTERN_OFFSETS):
            pattern = np.full(1, template_id, np.uint64)
            for offset in offsets:
                pattern = mix64(
                    pattern + self.hashes[(first if offset < 0 else last) + offset]
                )
            yield pattern.view(np.int64)


def _iter_mentions(text: str) -> Iterator[tuple[tuple, int, int]]:
    """Yield the seeds and the candidates outside them, each with its first and last word index."""
    words = word_spans(text)
    starts = [start for start, _ in words]

    def word_range(start: int, end: int) -> range:
        return range(bisect_right(starts, start) - 1, bisect_right(starts, end - 1))

    seeds = seed_spans(text)
    seed_words = {i for _, start, end in seeds for i in word_range(start, end)}
    candidates = candidate_spans(
        text, [span for i, span in enumerate(words) if i not in seed_words]
    )
    for kind, start, end in [*seeds, *((None, *span) for span in candidates)]:
        word_indices = word_range(start, end)
        yield (kind, start, end, text[start:end].lower()), word_indices[
            0
        ], word_indices[-1]


def _find_mentions(block: pa.RecordBatch) -> list:
    texts = block["text"].to_pylist()
    rows = [row for row, text in enumerate(texts) if may_contain_identifier(text)]
    contexts = _Contexts(block["text"].take(pa.array(rows, pa.int64())))
    matches = [
        (row, mention, start + first, start + last)
        for row, start in zip(rows, contexts.starts)
        for mention, first, last in _iter_mentions(texts[row])
    ]
    word_bounds = np.array([entry[2:] for entry in matches], np.int64).reshape(-1, 2)
    mentions = [[] for _ in texts]
    for (row, mention, *_), *patterns in zip(
        matches, *contexts.patterns(*word_bounds.T)
    ):
        mentions[row].append((*mention, patterns))
    return [block["doc_id"], mentions]


def _count_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each `pattern` in the corpus, regardless of what fills its slot.

    Tasks prefilter patterns with a fixed-size bitmap, and a join removes the false positives.
    """
    mask = (1 << _PREFILTER_BITS) - 1
    bit = expr("shiftleft(1L, int(pattern & 63))")
    bitmap_words = patterns.groupBy(shiftright(col("pattern").bitwiseAND(mask), 6)).agg(
        bit_or(bit)
    )
    indices, bits = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(1 << _PREFILTER_BITS - 6, "<i8")
    bitmap[indices] = bits

    def count_patterns(block: pa.RecordBatch) -> list:
        prefilter = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
        contexts = _Contexts(block["text"])
        hashes = np.concatenate(list(contexts.patterns(contexts.slots, contexts.slots)))
        return list(np.unique(hashes[prefilter[hashes & mask]], return_counts=True))

    partial_counts = map_blocks(
        texts.select("text"), count_patterns, "pattern bigint, n bigint"
    )
    totals = partial_counts.groupBy("pattern").agg(F.sum("n").alias("occurrences"))
    return materialize(totals.join(patterns, "pattern", "right"))


def _best_kind(scores: DataFrame, key: str) -> DataFrame:
    """Return the `kind` with the highest `score` per key; ties go to the name that sorts last."""
    best = F.max(struct("score", "kind")).alias("best")
    return scores.groupBy(key).agg(best).select(key, "best.*")


def _bootstrap(
    texts: DataFrame, mentions: DataFrame, confidence: float, support: int, passes: int
) -> DataFrame:
    """Return each seed `instance` and each one discovered by reliable patterns, with its `kind`."""
    pairs = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = store(
        pairs.groupBy("pattern", "instance").agg(F.count("*").alias("n")),
        "pattern-graph",
    )
    stats = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("n").alias("uses")
    )
    patterns = _count_occurrences(
        texts, materialize(stats.filter(col("instances") >= support))
    )
    # Add one to the denominator to avoid overconfidence in rare patterns.
    weight = (col("n") / (greatest("occurrences", "uses") + 1)).alias("share")
    graph = materialize(
        lookup(edges, patterns, ["pattern"], "inner").select(
            "pattern", "instance", weight
        )
    )

    seeds = mentions.filter(isnotnull("kind")).withColumn("score", lit(1.0))
    labeled = materialize(_best_kind(seeds, "instance"))
    count = labeled.count()
    for _ in range(passes):
        scores = (
            lookup(graph, labeled, ["instance"], "inner")
            .groupBy("pattern", "kind")
            .agg(
                F.sum(col("share") * col("score")).alias("score"),
                F.count("*").alias("backers"),
            )
        )
        reliable = scores.filter(
            (F.round("score", 9) >= confidence) & (col("backers") >= support)
        )
        matches = lookup(graph, _best_kind(reliable, "pattern"), ["pattern"], "inner")
        matches = matches.select("instance", col("score") * _DECAY, "kind")
        labeled = materialize(_best_kind(labeled.union(matches), "instance"))
        prev_count = count
        if (count := labeled.count()) == prev_count:
            break
    return labeled.drop("score")


def find_personal_data(
    docs: DataFrame, *, confidence: float = 0.5, support: int = 3, passes: int = 4
) -> DataFrame:
    """Return each row's `doc_id` and `spans` as (kind, start, end, seed), sorted by kind and start.

    Offsets are in code points, and the end is exclusive. `seed` is false for a discovered span. A
    pattern is reliable if at least `support` distinct instances of one kind give it a score of at
    least `confidence`. Every occurrence of a discovered identifier is tagged. Scoring stops when a
    pass discovers nothing, or after `passes` iterations to limit semantic drift.

    Every row gets its own spans, regardless of its id. Duplicate rows add no support to a pattern.
    """
    texts = select_id_and_text(docs)
    extracted = map_blocks(texts, _find_mentions, _MENTIONS_SCHEMA)
    # Only a hash of each identifier is written to shared storage.
    hashed = transform(
        "mentions", lambda m: m.withField("instance", xxhash64(m["instance"]))
    )
    rows = store(
        extracted.withColumns(
            {"mentions": hashed, "row": monotonically_increasing_id()}
        ),
        "mentions",
    )
    mentions = rows.select("row", inline("mentions"))
    labeled = _bootstrap(texts, mentions, confidence, support, passes)

    candidates = mentions.filter(isnull("kind")).drop("kind")
    discovered = lookup(candidates, labeled, ["instance"], "inner").withColumn(
        "seed", lit(False)
    )
    seeds = mentions.filter(isnotnull("kind")).withColumn("seed", lit(True))
    spans = seeds.unionByName(discovered)
    rank = array_position(lit(list(KINDS)), col("kind"))
    span = struct("kind", "start", "end", "seed").alias("span")
    ranked = when(isnotnull("kind"), struct(rank, span))
    sorted_spans = sort_array(collect_list(ranked))["span"].alias("spans")
    all_rows = rows.select("row", "doc_id").unionByName(spans, allowMissingColumns=True)
    return (
        all_rows.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), sorted_spans)
        .drop("row")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in angle brackets. Overlapping spans get one placeholder."""

    def replace_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = concat(acc["text"], gap, lit("<"), span["kind"], lit(">"))
        redacted = when(span["start"] >= acc["end"], appended).otherwise(acc["text"])
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_tail(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    fields = ("start", "end", "kind")
    sorted_spans = sort_array(
        transform(spans, lambda s: struct(*(s[f].alias(f) for f in fields)))
    )
    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(sorted_spans, initial, replace_span, append_tail)
