"""Streaming jobs that update the address table from landing files or a stream of updates."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from forecourt.addresses.merging import (
    get_latest_updates,
    merge_addresses,
    get_or_create_address_table,
)
from forecourt.ingest.inbox import Inbox
from forecourt.ingest.loading import apply_files, archive_applied, file_batch
from forecourt.operators.columns import add_audit_timestamp
from forecourt.session import create_small_df
from forecourt.sources.warehouse import Batch
from forecourt.streaming.runner import MAX_FILE_AGE, Runner

FILE_LOG = "address_file_log"
FILE_LOG_DDL = (
    "file_name string, status string, missing_columns string, rows_read bigint, "
    "rows_dropped bigint, rows_upserted bigint, checked_at timestamp_ntz"
)


def watch_inbox(
    runner: Runner,
    inbox: Inbox,
    clock: Callable[[], datetime],
    files_per_batch: int = 10,
) -> StreamingQuery:
    """Ingest each daily file exactly once, in arrival order, and archive it.

    The date in the file name is ignored, so a late-arriving file overwrites newer values. Each
    file's status is recorded in `address_file_log`. A rejected file stays in the inbox and, once
    corrected, is ingested at the next start or trigger.
    """
    addresses = get_or_create_address_table(runner.warehouse)
    file_log = runner.warehouse.table(FILE_LOG).ensure(FILE_LOG_DDL)

    def ingest_until(cutoff_ms: int) -> None:
        # The file source skips empty and corrected files and breaks timestamp ties arbitrarily.
        # A micro-batch therefore only sets the cutoff; the files come from a directory listing.
        pending = inbox.waiting()
        logged_names = {batch.rsplit(":", 2)[0] for batch in file_log.version.batches}
        corrected = [
            f
            for f in pending
            if f.name in logged_names and not file_log.has_applied(file_batch(f))
        ]
        cutoff_ms = max([cutoff_ms, *(file.modified for file in corrected)])
        landed = [
            file for file in pending if file.modified <= cutoff_ms or not file.size
        ]
        landed.sort(key=lambda file: (file.modified, file.name))
        if new_files := [
            file for file in landed if not file_log.has_applied(file_batch(file))
        ]:
            now = clock()
            entries = [
                (*report, now)
                for report in apply_files(inbox, addresses, new_files, now)
            ]
            batches = [file_batch(file) for file in new_files]
            file_log.append(
                create_small_df(inbox.spark, entries, FILE_LOG_DDL), batches
            )
        archive_applied(inbox, addresses, landed)

    def process_batch(files: DataFrame, _: Batch) -> None:
        ingest_until(
            files.agg(zeroifnull(F.max(unix_millis("modificationTime")))).first()[0]
        )

    ingest_until(0)
    # Each file has its own header, so stream only metadata; `process_batch` reads them in parallel.
    file_stream = (
        inbox.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=inbox.pattern("[0-9]" * 8), maxFileAge=MAX_FILE_AGE)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(inbox.incoming)
        .select("modificationTime")
    )
    if not runner.every:
        return runner.start("address_files", file_stream, process_batch)
    # Spark skips triggers with no new rows, so long-running jobs get a heartbeat row every second.
    heartbeats = inbox.spark.readStream.format("rate").option("numPartitions", 1).load()
    return runner.start(
        "address_files_and_ticks",
        file_stream.union(heartbeats.select(lit(None))),
        process_batch,
    )


def follow_address_updates(
    runner: Runner, updates: DataFrame, clock: Callable[[], datetime]
) -> StreamingQuery:
    """Upsert a stream of possibly out-of-order address updates into the address table.

    An update overwrites an address only if its position in the feed is later than that of the
    stored record, regardless of which job wrote that record.
    """
    addresses = get_or_create_address_table(runner.warehouse)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not addresses.has_applied(batch):
            latest = add_audit_timestamp(
                get_latest_updates(batch_df), "ingested_at", clock()
            )
            merge_addresses(addresses, latest, [batch], only_if_newer=True)

    return runner.start("address_updates", updates, upsert_batch)
