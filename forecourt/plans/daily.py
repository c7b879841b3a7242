"""Daily pipeline: ingest the address file, rebuild the clean tables and publish the marts."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from forecourt.addresses.merging import get_or_create_address_table
from forecourt.ingest.inbox import Inbox
from forecourt.ingest.loading import ALREADY_LOADED, RejectedFileError, load_day
from forecourt.plans.cleaning import refresh_clean_tables
from forecourt.plans.marts import build_marts_from_clean
from forecourt.plans.publishing import Mode, publish_marts
from forecourt.sources import Source, files
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's result for one file or table. `resumed` means an earlier attempt completed it."""

    stage: str
    subject: str
    status: str
    counts: Mapping[str, int]
    resumed: bool = False

    @property
    def succeeded(self) -> bool:
        """False if the file was missing or rejected, or the mart was not published."""
        return self.status in ("OK", ALREADY_LOADED)


def _ingest(inbox: Inbox, warehouse: Warehouse, run_time: datetime) -> StageResult:
    try:
        (report,) = load_day(inbox, warehouse, run_time)
    except RejectedFileError as exc:
        report = exc.report
    except FileNotFoundError:
        already_loaded = inbox.was_processed(run_time.date())
        status = ALREADY_LOADED if already_loaded else "MISSING_FILE"
        return StageResult(
            "ingest", inbox.pattern(run_time.date()), status, {}, already_loaded
        )
    counts = {
        name: value
        for name, value in report._asdict().items()
        if name.startswith("rows_")
    }
    already_loaded = report.status == ALREADY_LOADED
    return StageResult(
        "ingest", report.file_name, report.status, counts, already_loaded
    )


def _clean(
    source: Source, warehouse: Warehouse, run_time: datetime
) -> list[StageResult]:
    metrics = refresh_clean_tables(source, warehouse, run_time)
    return [
        StageResult("clean", table, "OK", counts) for table, counts in metrics.items()
    ]


def _publish(warehouse: Warehouse, run_time: datetime, mode: Mode) -> list[StageResult]:
    return [
        StageResult(
            "publish",
            result.mart,
            "OK" if result.published else "REFUSED",
            {"rows": result.mart_rows, "bad_rows": result.bad_rows},
        )
        for result in publish_marts(
            warehouse, build_marts_from_clean(warehouse, run_time), [mode]
        )
    ]


def run_daily_pipeline(
    source: Source,
    inbox: Inbox,
    warehouse: Warehouse,
    run_time: datetime,
    mode: Mode = Mode.QUARANTINE,
) -> list[StageResult]:
    """Run the ingest, clean and publish stages in sequence and return their results.

    If the address file is missing or rejected, the run continues with the stored addresses. To
    resume an interrupted run, rerun with the same `run_time`: completed stages are skipped, but
    the marts are republished if the addresses have changed since.
    """
    spark = warehouse.spark

    def run_stage_once(
        name: str, run_stage: Callable[[], list[StageResult]]
    ) -> list[StageResult]:
        checkpoint_path = f"{warehouse.root}/runs/{run_time:%Y%m%d-%H%M%S}/{name}.json"
        if files.exists(spark, checkpoint_path):
            stage_results = json.loads(files.read_first_line(spark, checkpoint_path))
            return [
                StageResult(*fields)._replace(resumed=True) for fields in stage_results
            ]
        stage_results = run_stage()
        files.create_file(spark, checkpoint_path, json.dumps(stage_results))
        return stage_results

    results = [_ingest(inbox, warehouse, run_time)]
    results += run_stage_once("clean", lambda: _clean(source, warehouse, run_time))
    address_version = get_or_create_address_table(warehouse).version.number
    results += run_stage_once(
        f"publish-{mode}-{address_version}", lambda: _publish(warehouse, run_time, mode)
    )
    for result in results:
        log.info("%s", result)
    return results
