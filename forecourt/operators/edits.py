"""Match strings at edit distance 1 using equi-joins instead of pairwise comparison.

The join key is a deletion key: a position and the string with the character there removed. Two
strings share a key if and only if they differ by a substitution at that position, or one is the
other with that character deleted. The join therefore has no false negatives or false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    left,
    lit,
    overlay,
    reverse,
    right,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from forecourt.functions.nulls import all_not_null
from forecourt.operators.joins import lookup
from forecourt.session import materialize

# Two segments are not selective enough: in a large table, most halves of a short code have a match.
_NUM_SEGMENTS = 3


def _explode_positions(df: DataFrame, text: str) -> DataFrame:
    """Explode each row into one row per `gap` position, from 1 to the string length plus one."""
    return df.withColumn("gap", explode(sequence(lit(1), F.length(text) + 1)))


def _delete_char(text: str) -> Column:
    """Delete the character at position `gap`, or return null if `gap` is past the end."""
    return when(col("gap") <= F.length(text), overlay(text, lit(""), "gap", 1))


def _hash_halves(text: str, block_col: str, length: Column) -> list[Column]:
    """Return prefix and suffix hashes, sized as halves of `length`, and the positions outside each."""
    midpoint = (length / 2).cast("int")
    halves = [
        (left(text, midpoint), midpoint + 1, length + 1),
        (right(text, length - midpoint), lit(1), midpoint),
    ]
    return [
        struct(
            xxhash64(block_col, length, lit(side), half).alias("_half"),
            (length < F.length(text)).alias("_is_longer"),
            start.alias("_first"),
            end.alias("_last"),
        )
        for side, (half, start, end) in enumerate(halves)
    ]


def generate_candidate_keys(df: DataFrame, text: str, block_col: str) -> DataFrame:
    """Explode rows, unique by `block_col` and `text`, into candidate (`gap`, `rest`) join keys.

    A string has two keys per character, and most never match. A single edit leaves one half of
    the shorter string unchanged, so keys are generated only when another string in the block
    shares that half, and only for positions in the other half.
    """
    length = F.length(text)
    is_longer = col("_is_longer")
    halves = array(
        *_hash_halves(text, block_col, length),
        *_hash_halves(text, block_col, length - 1)
    )
    half_hashes = df.select("*", inline(halves))
    short_count = col("_short")
    long_count = col("_long")
    shared_hashes = (
        half_hashes.groupBy("_half")
        .agg(count_if(~is_longer).alias("_short"), count_if(is_longer).alias("_long"))
        .filter((short_count > 0) & (short_count + long_count > 1))
    )

    def gap_bounds_if(condition: Column) -> Column:
        start, end = (when(condition, col(bound)) for bound in ("_first", "_last"))
        return array(F.min(start), F.max(end))

    def gap_in_bounds(bounds_col: str) -> Column:
        return col("gap").between(col(bounds_col)[0], col(bounds_col)[1])

    candidates = materialize(
        lookup(half_hashes, shared_hashes, ["_half"], "inner")
        .groupBy(*df.columns)
        .agg(
            gap_bounds_if(is_longer | (short_count > 1)).alias("_cut"),
            gap_bounds_if(~is_longer & (long_count > 0)).alias("_whole"),
        )
    )
    variants = array(
        when(gap_in_bounds("_cut"), _delete_char(text)),
        when(gap_in_bounds("_whole"), col(text)),
    )
    keyed = _explode_positions(candidates, text).withColumn("rest", explode(variants))
    return keyed.filter(all_not_null("rest")).drop("_cut", "_whole")


def _transpose_chars(text: str, position: Column) -> Column:
    """Swap the character at `position` with the next one."""
    return overlay(text, reverse(substr(text, position, lit(2))), position, 2)


def _explode_segments(df: DataFrame, *lengths: Column) -> DataFrame:
    """Explode each row by `_length` and by segment (`_first` to `_last`) of a string that long."""

    def segment_end(segment: Column) -> Column:
        return ((col("_length") * segment + 1) / _NUM_SEGMENTS).cast("int")

    segment = col("_part")
    return (
        df.withColumn("_length", explode(array(*lengths)))
        .withColumn("_part", explode(sequence(lit(1), lit(_NUM_SEGMENTS))))
        .withColumns(
            {"_first": segment_end(segment - 1) + 1, "_last": segment_end(segment)}
        )
        .drop("_part")
    )


def _surroundings(text: Column | str) -> Column:
    """Hash the prefix before the segment and the suffix after it."""
    prefix_len = col("_first") - 1
    suffix_len = col("_length") - col("_last")
    return xxhash64(
        "_length",
        prefix_len,
        suffix_len,
        left(text, prefix_len),
        right(text, suffix_len),
    )


def _find_candidate_positions(
    queries: DataFrame, reference: DataFrame, text: str
) -> list[DataFrame]:
    """Return both inputs with one row per `gap` position in or just after a candidate segment.

    An edit changes one segment of the reference string, or transposes that segment's last
    character with the next. A segment is therefore a candidate only if the other input has a
    string with the same prefix and suffix. Semi joins avoid fan-out when many strings share them.
    """
    length, join_key = F.length(text), "_surroundings"
    probe_hashes = array(
        _surroundings(text), _surroundings(_transpose_chars(text, col("_last")))
    )
    probe_hashes = when(col("_length") == length, probe_hashes).otherwise(
        array(_surroundings(text))
    )
    queries = _explode_segments(queries.select(text), length - 1, length, length + 1)
    queries = queries.withColumn(join_key, explode(array_distinct(probe_hashes)))
    reference = _explode_segments(reference.select(text), length).withColumn(
        join_key, _surroundings(text)
    )
    reference = materialize(
        lookup(reference, queries.select(join_key).distinct(), [join_key], "left_semi")
    )
    queries = lookup(
        queries, reference.select(join_key).distinct(), [join_key], "left_semi"
    )
    positions = sequence("_first", col("_last") + 1)
    return [df.withColumn("gap", explode(positions)) for df in (queries, reference)]


def find_one_edit_pairs(
    queries: DataFrame, reference: DataFrame, text: str, match: str
) -> DataFrame:
    """Pair each string in `queries` with the `reference` strings one edit away, named `match`.

    An edit is an insertion, deletion, substitution or adjacent transposition. Both inputs must
    hold distinct strings. A key matches at most one reference string per alphabet character.
    """
    gap = col("gap")
    no_gap = lit(0)
    original = col(text)
    shortened = _delete_char(text)

    def make_key(position: Column, variant: Column) -> Column:
        return struct(position.alias("position"), variant.alias("rest"))

    probe_keys = (
        when(col("_length") > F.length(original), array(make_key(gap, original)))
        .when(col("_length") < F.length(original), array(make_key(no_gap, shortened)))
        .otherwise(
            array(
                make_key(gap, shortened), make_key(no_gap, _transpose_chars(text, gap))
            )
        )
    )
    index_key = when(gap <= col("_last"), make_key(gap, shortened)).otherwise(
        make_key(no_gap, original)
    )
    queries, reference = _find_candidate_positions(queries, reference, text)
    probes = queries.select(text, inline(probe_keys))
    index = reference.select(original.alias(match), index_key.alias("key"))
    pairs = lookup(probes, index.select(match, "key.*"), ["position", "rest"], "inner")
    return pairs.filter(original != col(match)).select(text, match).distinct()
