"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job leaves a
table empty and a job cannot overwrite a table that it reads. Here every write goes to a new
directory and is then committed by a small manifest file that lists the table's directories:

    <warehouse>/<table>/data/<write>/...          immutable Parquet files
    <warehouse>/<table>/versions/00000007.json    manifest; the highest number is current

The manifest also records the batches applied to the table, so that jobs can detect replayed
batches. Data files may contain extra columns outside the table schema for use by the job that
wrote them; these are read only on request.
"""

import dataclasses
import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import BooleanType, StructType

from forecourt.operators.columns import conform_to_schema
from forecourt.session import run_concurrently, new_scratch_path
from forecourt.sources import files

# An incrementally updated table is fully compacted once its data spans this many writes.
MOST_WRITES = 500

_PARTITION = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """A batch identifier. A stream uses a fixed name and increments `sequence`."""

    name: str
    sequence: int = 0


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. If `schema` is None, the table does not exist.

    `folders` may also list individual files. If `awaits` names a commit marker, the version
    becomes visible only once that file exists.
    """

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = dataclasses.field(default_factory=list)
    batches: dict[str, int] = dataclasses.field(default_factory=dict)
    awaits: str | None = None

    def folders_of(self, partitions: Collection[str | None] | None) -> list[str]:
        """Return the data paths for `partitions`, or all paths if it is None."""
        return [
            f
            for f in self.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2].partition("/")[0])
    return None if value == _NULL_PARTITION else value


class Table:
    """A snapshot of a table when it was opened, plus the changes made through this instance.

    Only one writer is supported at a time. If another writer has committed in the meantime, the
    commit fails with FileExistsError instead of overwriting those changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._latest_version()

    def _pointer(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _latest_version(self) -> Version:
        """Find the latest version by exponential search, relying on contiguous version numbers."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._pointer(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        for number in range(latest, 0, -1):
            version = Version(
                **json.loads(files.read_first_line(self.spark, self._pointer(number)))
            )
            if not version.awaits or files.exists(
                self.spark, f"{self.path}/{version.awaits}"
            ):
                return dataclasses.replace(version, number=latest, awaits=None)
        return Version(latest)

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.version.schema is not None

    @property
    def schema(self) -> StructType:
        """The table schema; raises FileNotFoundError if the table does not exist."""
        if not self.exists:
            raise FileNotFoundError(f"No such table: {self.path}")
        return StructType.fromJson(self.version.schema)

    @property
    def partitions(self) -> set[str | None]:
        """The partition values of a partitioned table, as strings."""
        return set(map(_parse_partition_value, self.version.folders))

    def has_applied(self, batch: Batch) -> bool:
        """Return whether `batch` has already been applied to the table."""
        return self.version.batches.get(batch.name, -1) >= batch.sequence

    def read(
        self, partitions: Collection[str | None] | None = None, also: str = ""
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self.read_files(self.version.folders_of(partitions), also)

    def read_files(self, relative_paths: Collection[str], also: str = "") -> DataFrame:
        """Read data files or directories. `also` is DDL for extra columns, null where missing."""
        schema = StructType([*self.schema, *(StructType.fromDDL(also) if also else [])])
        if not relative_paths:
            return conform_to_schema(self.spark.range(0).drop("id").limit(0), schema)
        paths = [files.escape_glob(f"{self.path}/{path}") for path in relative_paths]
        return self.spark.read.schema(schema).parquet(*paths)

    def per_file(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        *aggregates: Column,
        partitions: Collection[str | None] | None = None,
    ) -> dict[str, list]:
        """Return the count and `aggregates` of the rows matching `filter_rows`, per data file.

        Files without matches are omitted. Only the required columns are read.
        """
        if not self.version.folders_of(partitions):
            return {}
        df = self.read(partitions).withColumn("_file", col("_metadata.file_path"))
        file_stats = (
            filter_rows(df).groupBy("_file").agg(count("*"), *aggregates).collect()
        )
        return {
            f"data/{unquote(uri.rpartition('/data/')[2])}": stats
            for uri, *stats in file_stats
        }

    def due_for_rewrite(self, affected_files: Iterable[str]) -> list[str]:
        """Return the affected files, or all data paths if the table is due for compaction."""
        return list(
            self.version.folders if len(self._writes) >= MOST_WRITES else affected_files
        )

    def rewrite(
        self,
        old_paths: Collection[str],
        df: DataFrame,
        batches: Iterable[Batch] = (),
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Replace `old_paths` with `df`, keep all other files, and return the new directories."""
        removed = set(old_paths)
        affected_dirs = set(map(posixpath.dirname, old_paths))
        retained = []
        for folder in self.version.folders:
            paths = [folder]
            if folder in affected_dirs:
                part_files = files.list_folder(
                    self.spark, f"{self.path}/{folder}", "part-*"
                )
                paths = [f"{folder}/{part.name}" for part in part_files]
            retained += [path for path in paths if path not in removed]
        typed_df = df.withColumns(
            {f.name: col(f.name).cast(f.dataType) for f in self.schema}
        )
        new_dirs = self.stage(
            typed_df, self.version.partition_by, rebalance=rebalance
        ).folders
        self.publish(
            dataclasses.replace(self.version, folders=retained + new_dirs), batches
        )
        return new_dirs

    def ensure(self, ddl: str) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.recreate(ddl)
        return self

    def recreate(self, ddl: str) -> None:
        """Recreate the table with the given schema, no rows and no applied batches."""
        self.publish(Version(schema=StructType.fromDDL(ddl).jsonValue()))

    def partitioned_by(self, column: str) -> "Table":
        """Ensure the table is partitioned by the given low-cardinality column or SQL expression."""
        if self.version.partition_by != column:
            if self.version.folders:
                self.replace(self.read(), partition_by=column)
            else:
                self.publish(dataclasses.replace(self.version, partition_by=column))
        return self

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values for the rows in `df`, as strings."""
        values = df.select(expr(self.version.partition_by).cast("string")).distinct()
        return {value or None for (value,) in values.collect()}

    def replace(
        self,
        df: DataFrame,
        batches: Iterable[Batch] = (),
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table's data and schema."""
        self.publish(self.stage(df, partition_by, rebalance=rebalance), batches)

    def append(
        self,
        df: DataFrame,
        batches: Sequence[Batch] = (),
        replacing: Collection[str | None] = (),
    ) -> None:
        """Append rows by column name, overwriting the partitions listed in `replacing`.

        This is a no-op if `batches` is non-empty and all of them have already been applied.
        """
        if batches and all(map(self.has_applied, batches)):
            return
        staged = self.stage(
            conform_to_schema(df, self.schema), self.version.partition_by
        )
        retained = [
            folder
            for folder in self.version.folders
            if _parse_partition_value(folder) not in replacing
        ]
        self.publish(
            dataclasses.replace(staged, folders=retained + staged.folders), batches
        )

    def stage(
        self, df: DataFrame, partition_by: str | None = None, *, rebalance: bool = True
    ) -> Version:
        """Write `df` to a new directory that is invisible to readers until `publish` commits it.

        Disable `rebalance` to avoid a shuffle if each task has rows for only a few partitions.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if partition_by:
            output_df = df.withColumn(_PARTITION, expr(partition_by).cast("string"))
            # Rebalancing coalesces a small partition into one file and splits a large one. A boolean
            # partition key produces only two files per task, which does not justify a shuffle.
            if (
                rebalance
                and df.selectExpr(partition_by).schema[0].dataType != BooleanType()
            ):
                output_df = output_df.hint("rebalance", _PARTITION)
            output_df.write.partitionBy(_PARTITION).parquet(target)
            partition_dirs = files.list_folder(self.spark, target, f"{_PARTITION}=*")
            folders = [f"{folder}/{entry.name}" for entry in partition_dirs]
        else:
            df.write.parquet(target)
            folders = [folder]
        return dataclasses.replace(
            self.version,
            schema=df.schema.jsonValue(),
            partition_by=partition_by,
            folders=folders,
        )

    def publish(self, staged: Version, batches: Iterable[Batch] = ()) -> None:
        """Atomically commit a staged version and record its applied batches."""
        version = dataclasses.replace(
            staged,
            number=self.version.number + 1,
            batches=staged.batches | dict(batches),
        )
        manifest_path = self._pointer(version.number)
        files.create_file(
            self.spark, manifest_path, json.dumps(dataclasses.asdict(version))
        )
        self.version = version

    @property
    def _writes(self) -> set[str]:
        return {folder.split("/")[1] for folder in self.version.folders}

    def unused_folders(self) -> list[str]:
        """Return data directories no longer referenced, for a retention policy to expire."""
        referenced = self._writes
        data_dirs = files.list_folder(self.spark, f"{self.path}/data")
        return [entry.path for entry in data_dirs if entry.name not in referenced]


class Warehouse:
    """A directory of tables. `root` defaults to a new directory in the session's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def table(self, name: str) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite the tables' data and schemas using a shared commit marker."""
        targets = {name: self.table(name) for name in tables}
        staged = run_concurrently(
            self.spark, lambda name: targets[name].stage(tables[name]), tables
        )
        commit_marker = f"commits/{uuid.uuid4().hex}"
        for table, version in zip(targets.values(), staged):
            table.publish(dataclasses.replace(version, awaits=f"../{commit_marker}"))
        files.create_file(self.spark, f"{self.root}/{commit_marker}", "")
