"""Tests for atomic table writes and use of the configured checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from forecourt import session
from forecourt.session import create_small_df
from forecourt.sources.warehouse import Batch, Table, Warehouse
from tests.support import SimulatedCrash, assert_rows_equal, crash_in


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )


def test_ensure_creates_missing_table_and_preserves_existing_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    table = warehouse.table("t").ensure("id int, note string")
    assert_rows_equal(warehouse.read("t"), [])
    table.append(spark.range(2))
    stored_df = warehouse.table("t").ensure("other date").read()
    assert stored_df.dtypes == [("id", "int"), ("note", "string")]
    assert_rows_equal(stored_df, [(0, None), (1, None)])


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    original_df = warehouse.save("t", spark.range(3))
    updated_df = warehouse.save("t", original_df.select((col("id") * 2).alias("twice")))
    assert updated_df.columns == ["twice"]
    assert_rows_equal(updated_df, [[0], [2], [4]])
    assert_rows_equal(original_df, [[0], [1], [2]])
    assert len(warehouse.table("t").unused_folders()) == 1


def test_replace_all_is_atomic_on_write_failure(spark, warehouse):
    warehouse.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace_all({"a": spark.range(5), "b": make_failing_df(spark)})
    assert [warehouse.read(name).count() for name in "ab"] == [1, 1]


def test_replace_all_is_atomic_on_crash_between_tables(spark, warehouse):
    warehouse.replace_all({"a": spark.range(1), "b": spark.range(1)})
    replacements = dict.fromkeys(["new", "a", "b"], spark.range(5))
    crash = crash_in(Table, "publish", lambda table, *_: table.path.endswith("/b"))
    with crash, pytest.raises(SimulatedCrash):
        warehouse.replace_all(replacements)
    assert [warehouse.read(name).count() for name in "ab"] == [1, 1]
    assert not warehouse.table("new").exists
    warehouse.replace_all(replacements)
    assert [warehouse.read(name).count() for name in replacements] == [5, 5, 5]


def test_table_resolves_latest_version(warehouse):
    for version in range(1, 20):
        warehouse.table("t").recreate(f"column{version} int")
        assert warehouse.table("t").schema.names == [f"column{version}"]


def test_rewrite_preserves_unaffected_files(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "data" / "my [new] 100%")).table("t")
    with session.session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(
            spark.range(0, 6, 1, 1).withColumn("kind", lit("a=b/ c")),
            partition_by="kind",
        )
    files_before = set(table.read().inputFiles())
    matched = table.per_file(lambda df: df.filter("id = 3"))
    table.rewrite(
        matched, table.read_files(matched).filter("id <> 3").withColumn("note", lit(1))
    )
    assert len(files_before & set(table.read().inputFiles())) == 2
    result_df = table.read(["a=b/ c"], also="note int").select("id", "note")
    assert_rows_equal(result_df, [(0, None), (1, None), (2, 1), (4, None), (5, None)])
    assert table.read().columns == ["id", "kind"]


def test_batch_append_is_idempotent(spark, warehouse):
    warehouse.table("t").ensure("id bigint")
    for batch_id in (0, 1, 1, 0):
        warehouse.table("t").append(spark.range(2), [Batch("feed", batch_id)])
    assert warehouse.read("t").count() == 4


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    ddl = "month string, total int"
    table = warehouse.table("t")
    table.replace(
        create_small_df(spark, [("a=b/c", 1), ("feb", 2), (None, 3), ("gone", 4)], ddl)
    )
    unaffected_files = table.partitioned_by("month").read(["a=b/c"]).inputFiles()
    updates_df = create_small_df(spark, [("feb", 20), (None, 30)], ddl)
    table.append(updates_df, replacing=table.partitions_of(updates_df) | {"gone"})
    assert_rows_equal(warehouse.read("t"), [("a=b/c", 1), ("feb", 20), (None, 30)])
    assert unaffected_files and set(unaffected_files) < set(
        warehouse.read("t").inputFiles()
    )


def test_conflicting_write_fails_and_preserves_first_commit(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert warehouse.read("t").count() == 1


def test_warehouse_path_supports_spaces_and_glob_characters(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "my [new] store")).save("t", spark.range(2))
    assert Warehouse(spark, str(tmp_path / "my [new] store")).read("t").count() == 2


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert Warehouse(spark).root.startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
