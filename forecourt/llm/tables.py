"""Helpers for persisting intermediate tables and salting skewed joins."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from forecourt.session import materialize, new_scratch_path, session_settings

# Salt only keys above this row count, and cap the number of salted keys to bound the broadcast.
_ROWS_PER_SALT = 128
_SALTED_KEYS = 16_384


def store(df: DataFrame, label: str) -> DataFrame:
    """Persist a large DataFrame as compressed Parquet in shared scratch storage and read it back.

    The data survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, cleanup_conf):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a small DataFrame from a query plan literal, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    payload = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(payload), ArrayType(schema)))
    )


def find_hot_keys(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the most frequent keys by `count_col`, with their salt bucket count in `_salts`."""
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(col(count_col) / _ROWS_PER_SALT), lit(4 * num_partitions))
    hot_keys = counts.filter(col(count_col) > _ROWS_PER_SALT).orderBy(
        desc(count_col), key
    )
    return materialize(
        hot_keys.limit(_SALTED_KEYS).select(key, num_salts.alias("_salts"))
    )


def salted_join(
    docs: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join documents to a lookup table with one row per key; `how` must be inner or left.

    `hot_keys` is the output of `find_hot_keys` for a fixed-width column in `on`. Documents with a
    hot key are salted by a hash of `spread_by`, and the lookup row is replicated for each salt.
    """

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), hot_keys.columns[0], "left")

    num_salts = coalesce("_salts", lit(1))
    salt_values = explode(sequence(lit(0), num_salts - 1))
    salted = with_salt_counts(docs).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = with_salt_counts(lookup_df).withColumn("_salt", salt_values)
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
