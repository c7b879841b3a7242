"""Shared streaming utilities: a file source, exactly-once micro-batches and table merges."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.text import Normalizer
from forecourt.operators.joins import fits_broadcast, lookup
from forecourt.schemas import TableSpec
from forecourt.session import materialize, session_settings
from forecourt.sources.warehouse import Batch, Table, Warehouse

# By default a file source ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema from `spec`."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(spec.ddl).parquet(path)


@dataclass(frozen=True)
class Runner:
    """Runs streaming jobs with a shared trigger and a warehouse for tables and checkpoints.

    `every` is the trigger interval, such as "5 minutes". If set, a job runs until it is stopped.
    Otherwise it processes the available data and exits; the next run resumes from the checkpoint.

    `state_partitions` is the number of state stores, by default one per shuffle partition. Every
    batch commits each of them, and the number is fixed when a job first starts.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls `process_batch` for each micro-batch.

        Spark may replay the last batch after a restart, so `process_batch` must be idempotent: it
        must record the batch in each table it changes and skip tables that already applied it.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{name}")
            .foreachBatch(
                lambda df, batch_id: process_batch(
                    df, Batch(f"stream {name}", batch_id)
                )
            )
            .trigger(**trigger)
        )
        if output_mode == "append" or not self.state_partitions:
            return writer.start()
        state_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with session_settings(stream.sparkSession, state_conf):
            return writer.start()


def append_and_compact(
    table: Table, df: DataFrame, batch: Batch, compact: Callable[[DataFrame], DataFrame]
) -> None:
    """Append a batch reduced by `compact`, and periodically compact the whole table."""
    if not table.has_applied(batch):
        old_files = table.due_for_rewrite([])
        table.rewrite(
            old_files, compact(table.read_files(old_files).unionByName(df)), [batch]
        )


def merge_into(
    table: Table,
    updates: DataFrame,
    batch: Batch,
    *,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    fold: Normalizer | None = None,
    reach: Callable[[DataFrame], Collection[str | None]] | None = None,
    provided: Sequence[Column] = (),
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    rebalance: bool = True,
) -> None:
    """Merge a batch's partial results with the existing rows that match on `keys`.

    Only the batch's partitions, or those returned by `reach`, are scanned, and only files with a
    matching row are rewritten. `provided` holds extra join conditions, which can reference the
    incoming row as the struct `fresh`. If the batch's keys can be broadcast, the unmatched rows in
    those files are not shuffled by key.

    `updates` is materialized for the lookup, so prefer adding wide columns later in `complete`.
    Disable `rebalance` if the output of `combine` is already clustered by partition.
    """
    if table.has_applied(batch):
        return
    updates = materialize(updates)
    can_broadcast = fits_broadcast(updates if provided else updates.select(*keys))
    lookup_df = updates.select(*keys, struct("*").alias("fresh"))
    lookup_df = broadcast(lookup_df) if can_broadcast else lookup_df

    def join_updates(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup(
            df, lookup_df, keys, how, match_nulls=True, fold=fold, provided=provided
        )

    partitions = (reach or table.partitions_of)(updates)
    files_to_rewrite = table.due_for_rewrite(
        table.per_file(join_updates, partitions=partitions)
    )
    existing = table.read_files(files_to_rewrite)
    unchanged, to_merge = existing.limit(0), existing
    if files_to_rewrite and can_broadcast:
        unchanged = join_updates(existing, "left_anti")
        to_merge = join_updates(existing)
    merged = combine(to_merge.unionByName(complete(updates)))
    table.rewrite(
        files_to_rewrite, unchanged.unionByName(merged), [batch], rebalance=rebalance
    )
