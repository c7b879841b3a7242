"""End-to-end CLI tests, from an empty warehouse to exported marts, using synthetic data."""

import pytest

from forecourt.catalog import QUERIES
from forecourt.cli import STREAMS, main
from forecourt.plans.sql import MONTHLY_REVENUE
from forecourt.plans.steps_sql import PUBLISHED_SALES_MART
from forecourt.quality.sql import LABEL_FREQUENCIES
from forecourt.schemas import INPUT_TABLES
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")

RUN_TIME_ARGS = ["--run-time", "2026-03-28"]
ADDRESS_CSV_HEADER = "customer_id,address,city,province"


@pytest.mark.parametrize("job", STREAMS)
def test_stream_command_exits_cleanly_on_empty_input(
    warehouse, empty_dir, tmp_path, job
):
    for spec in INPUT_TABLES:
        (tmp_path / f"{spec.name}.parquet").mkdir()
    assert (
        main(["stream", job, warehouse.root, str(tmp_path), "--data", empty_dir]) == 0
    )


def test_stream_command_processes_available_input(warehouse, messy_dir):
    assert main(["stream", "sales", warehouse.root, messy_dir]) == 0
    assert_matches_sql(warehouse.read("live_sales_summary"), MONTHLY_REVENUE, messy_dir)


def test_query_command_writes_to_output_dir(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(["query", "value_counts", messy_dir, "--out", output_dir, *RUN_TIME_ARGS])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_dir), LABEL_FREQUENCIES, messy_dir)


def test_queries_command_lists_each_query_with_one_line_summary(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
