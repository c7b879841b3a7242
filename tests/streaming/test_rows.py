"""Tests for late-arriving data and exactly-once crash recovery in row streams."""

import re
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.addresses.merging import merge_updates, get_or_create_address_table
from forecourt.defaults import RUN_TIME
from forecourt.plans import sql
from forecourt.plans.marts import ServiceTables
from forecourt.schemas import (
    ADDRESS_UPDATES,
    AFTER_SALES_RAW,
    CUSTOMER_ADDRESSES,
    SALES_RAW,
)
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Batch, Table
from forecourt.streaming import addresses, marts, runner, workshop
from forecourt.streaming.runner import Runner, read_parquet_stream
from tests import made_up
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    make_table_df,
    written_plans,
)

NOON = datetime(2025, 12, 20, 12)


class FileStreamSource:
    """A test source that writes rows to a Parquet directory and reads them as a stream."""

    def __init__(self, spark, folder, spec):
        self.folder = Path(folder, spec.name)
        self.spec = spec
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), spec)

    def send(self, *rows):
        columns = self.stream.columns
        values = [
            row if isinstance(row, tuple) else map(row.get, columns) for row in rows
        ]
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(made_up.make_arrow_table(self.spec.ddl, values), path)


class CrashingRunner(Runner):
    """A runner that crashes after writing a micro-batch, before Spark commits it."""

    def start(self, name, stream, write, output_mode="append"):
        def write_and_crash(batch_df, batch):
            write(batch_df, batch)
            raise SimulatedCrash(name)

        return super().start(name, stream, write_and_crash, output_mode)


@pytest.fixture
def visits(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, AFTER_SALES_RAW)


@pytest.fixture
def sales(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, SALES_RAW)


@pytest.fixture
def drain(warehouse):
    """Run a job on all available input. With `replay`, crash first so the batch is reprocessed."""

    def run(job, *inputs, replay=False):
        if replay:
            with pytest.raises(StreamingQueryException, match="write_and_crash"):
                job(CrashingRunner(warehouse), *inputs).awaitTermination()
        job(Runner(warehouse), *inputs).awaitTermination()

    return run


def test_streaming_sales_mart_matches_full_rebuild(warehouse, sales, drain, messy_dir):
    rows = made_up.generate_dirty_tables(seed=7)["sales_raw"]
    for batch_index in range(3):
        sales.send(*rows[batch_index::3])
        drain(marts.follow_sales, sales.stream, replay=batch_index == 1)
    assert_matches_sql(warehouse.read(marts.LIVE_SALES), sql.MONTHLY_REVENUE, messy_dir)


def test_sale_is_not_lost_after_mart_write_failure(warehouse, sales, drain):
    sales.send({"price": "5"}, {"price": "5"})
    with crash_in(Table, "replace"), pytest.raises(StreamingQueryException):
        drain(marts.follow_sales, sales.stream)
    drain(marts.follow_sales, sales.stream)
    assert_rows_equal(warehouse.read(marts.LIVE_SALES), [(None, "UNKNOWN", None, 5, 1)])


def test_streaming_service_mart_matches_full_rebuild(
    spark, warehouse, visits, drain, messy_dir
):
    rows = made_up.generate_dirty_tables(seed=7)["after_sales_raw"]
    tables = ServiceTables.of(Extract(spark, messy_dir))._replace(visits=visits.stream)
    for batch_index in range(2):
        visits.send(*rows[batch_index::2])
        drain(marts.follow_service, tables, replay=batch_index == 1)
    mart_df = warehouse.read(marts.LIVE_SERVICE).drop("grouped_by")
    assert_matches_sql(mart_df, sql.AFTERSALES_ROWS, messy_dir)


@pytest.mark.usefixtures("spread_out")
def test_large_batch_shuffles_service_mart_once(
    spark, warehouse, visits, drain, messy_dir
):
    rows = made_up.generate_dirty_tables(seed=7)["after_sales_raw"]
    tables = ServiceTables.of(Extract(spark, messy_dir))._replace(visits=visits.stream)
    for batch_index in range(2):
        visits.send(*rows[batch_index::2])
        with written_plans() as plans:
            drain(marts.follow_service, tables)
        shuffles = re.findall(r"Exchange (\w+)(.*)", *plans)
        post_join_shuffles = [
            scheme for scheme, keys in shuffles if "customer_id" not in keys
        ]
        assert post_join_shuffles == ["rangepartitioning"]
    mart_table = warehouse.table(marts.LIVE_SERVICE)
    assert_matches_sql(
        mart_table.read().drop("grouped_by"), sql.AFTERSALES_ROWS, messy_dir
    )


def test_static_tables_are_read_only_at_job_startup(spark, warehouse, tmp_path):
    class DeferredRunner(Runner):
        def start(self, name, stream, write, output_mode="append"):
            return lambda: write(stream, Batch(name))

    static_tables = {
        "sales_raw": [("V", *[None] * 5)],
        "customers_raw": [(1, "Ana", None, None)],
    }
    extract_dir = made_up.write_extract(tmp_path / "stored", static_tables)
    visit = {
        "service_ticket": "T",
        "vin": "V",
        "customer_id": 1,
        "service_date": NOON.date(),
    }
    visits_df = make_table_df(
        spark, AFTER_SALES_RAW, *[visit | {"created_at": NOON}] * 5
    )
    tables = ServiceTables.of(Extract(spark, extract_dir))._replace(visits=visits_df)
    batch_callbacks = [
        marts.follow_service(DeferredRunner(warehouse), tables),
        workshop.follow_priority_alerts(
            DeferredRunner(warehouse), visits_df, tables.sales
        ),
    ]
    for file in Path(extract_dir).glob("*/*.parquet"):
        file.write_text("made unreadable for the test")
    for run_batch in batch_callbacks:
        run_batch()
    for name in (marts.LIVE_SERVICE, workshop.PRIORITY_ALERTS):
        assert_rows_equal(
            warehouse.read(name).select("vin", "priority"), [("V", "MED")]
        )


def test_stale_update_does_not_overwrite_newer_address(
    spark, warehouse, drain, tmp_path
):
    updates = FileStreamSource(spark, tmp_path, ADDRESS_UPDATES)

    def make_row(customer_id, day, line_no):
        ordering_fields = {"drop_date": date(2025, 9, day), "line_no": line_no}
        return ordering_fields | {
            "customer_id": customer_id,
            "address": f" {day}/{line_no} ",
        }

    updates.send(make_row(7, 5, 2), make_row(8, 5, 3), make_row(None, 5, 4))
    drain(addresses.follow_address_updates, updates.stream, lambda: RUN_TIME)
    updates.send(
        make_row(7, 4, 9), make_row(7, 5, 1), make_row(8, 5, 9), make_row(1, 1, 1)
    )
    drain(
        addresses.follow_address_updates, updates.stream, lambda: RUN_TIME, replay=True
    )
    stored_df = warehouse.read("customer_addresses").select(
        "id", "customer_id", "address"
    )
    assert_rows_equal(stored_df, [(1, 7, "5/2"), (2, 8, "5/9"), (3, 1, "1/1")])


def test_mistyped_year_does_not_rewrite_existing_episodes(warehouse, visits, drain):
    visits.send(
        *[{"vin": "V", "service_date": date(year, 5, 1)} for year in (2024, 2025)]
    )
    drain(workshop.follow_service_episodes, visits.stream)
    files_before = set(warehouse.read(workshop.SERVICE_EPISODES).inputFiles())
    visits.send({"vin": "V", "service_date": date(2015, 5, 1)})
    drain(workshop.follow_service_episodes, visits.stream)
    assert files_before < set(warehouse.read(workshop.SERVICE_EPISODES).inputFiles())


def test_visit_counts_in_seven_sliding_windows_regardless_of_lateness(
    warehouse, visits, drain
):
    midnight = datetime(2025, 12, 20)
    on_time_visit = {"created_at": midnight, "service_date": midnight.date()}
    visits.send(on_time_visit | {"service_type": " repair"}, {})
    drain(workshop.follow_workshop_load, visits.stream)
    late_visit = {
        "created_at": midnight - timedelta(seconds=1),
        "service_date": date(2020, 1, 1),
    }
    visits.send(late_visit | {"service_type": "REPAIR"})
    drain(workshop.follow_workshop_load, visits.stream, replay=True)
    counts_by_day = {13: (1, 1), **dict.fromkeys(range(14, 20), (2, 1)), 20: (1, 0)}
    expected = [
        (date(2025, 12, day), "REPAIR", *counts)
        for day, counts in counts_by_day.items()
    ]
    assert_rows_equal(warehouse.read(workshop.WORKSHOP_LOAD), expected)


@pytest.mark.usefixtures("spread_out")
def test_late_visit_merges_episodes_across_year_boundary(warehouse, visits, drain):
    def day(offset):
        return NOON.date() + timedelta(offset)

    visits.send(
        *[{"vin": "V", "service_date": day(n)} for n in (-400, 0, 1, 29, 29, 44)], {}
    )
    drain(workshop.follow_service_episodes, visits.stream)
    assert_rows_equal(
        workshop.read_repair_episodes(warehouse), [("V", day(0), day(1), 2)]
    )
    visits.send({"vin": "V", "service_date": day(15)})
    drain(workshop.follow_service_episodes, visits.stream, replay=True)
    assert_rows_equal(
        workshop.read_repair_episodes(warehouse), [("V", day(0), day(29), 5)]
    )


def test_alert_is_raised_once_and_backdated_by_late_visits(
    spark, warehouse, visits, drain
):
    job = (
        workshop.follow_priority_alerts,
        visits.stream,
        make_table_df(spark, SALES_RAW, {"vin": "V"}),
    )

    def send_visits(*hour_offsets):
        visit = {"service_ticket": "T", "service_date": NOON.date()}
        timestamps = [NOON + timedelta(hours=offset) for offset in hour_offsets]
        vins = ("V", "unsold")
        visits.send(
            *[
                visit | {"vin": vin, "created_at": ts}
                for ts in timestamps
                for vin in vins
            ]
        )

    def assert_alerts(*expected):
        rows = [
            ("2025", "V", priority, NOON + timedelta(hours=h), n)
            for priority, h, n in expected
        ]
        assert_rows_equal(warehouse.read(workshop.PRIORITY_ALERTS), rows)

    send_visits(1, 2, 3, 4)
    crash = crash_in(workshop, "merge_into")
    with crash, pytest.raises(StreamingQueryException):
        drain(*job)
    drain(*job)
    assert_alerts()
    send_visits(9)
    drain(*job)
    assert_alerts(("MED", 9, 1))
    send_visits(0, 0, 5, 5, 5, 5, 20)
    drain(*job, replay=True)
    assert_alerts(("MED", 3, 1), ("HIGH", 9, 2))


def test_late_sale_within_one_week_clears_unmatched_visits(
    warehouse, visits, sales, drain
):
    job = (workshop.follow_unmatched_visits, visits.stream, sales.stream)
    deadline = NOON + timedelta(hours=168)
    too_late = deadline + timedelta(microseconds=1)

    def assert_unmatched(*expected):
        unmatched_df = warehouse.read(workshop.UNMATCHED_VISITS)
        assert_rows_equal(unmatched_df.select("vin", "sale_entered"), expected)

    sales.send({"vin": "old", "created_at": datetime(2001, 1, 1)}, {"vin": "never"})
    visits.send(
        *[{"vin": vin, "created_at": NOON} for vin in ("in time", "late", "late", None)]
    )
    drain(*job)
    assert_unmatched(("in time", None), ("late", None), ("late", None))
    sales.send(
        {"vin": "in time", "created_at": deadline},
        {"vin": "late", "created_at": too_late},
    )
    visits.send(
        {"vin": "old", "created_at": NOON}, {"vin": "never", "created_at": NOON}
    )
    drain(*job, replay=True)
    assert_unmatched(("late", too_late), ("late", too_late), ("never", None))
    files_before = set(warehouse.read(workshop.UNMATCHED_VISITS).inputFiles())
    visits.send({"vin": "late", "created_at": NOON})
    drain(*job)
    assert_unmatched(*[("late", too_late)] * 3, ("never", None))
    assert files_before < set(warehouse.read(workshop.UNMATCHED_VISITS).inputFiles())


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("forecourt.sources.warehouse.MOST_WRITES", 2)
    table = warehouse.table("seen").ensure("id bigint")
    for batch_id in (0, 1, 2, 2):
        ids_df = spark.range(batch_id + 1)
        runner.append_and_compact(
            table, ids_df, Batch("feed", batch_id), lambda df: df.distinct()
        )
    assert_rows_equal(table.read(), [[0], [1], [2]])
    assert len(table.version.folders) == 1
