"""Inspect pending address files without loading or moving them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, zeroifnull

from forecourt.functions.nulls import all_not_null
from forecourt.functions.parsing import require_integer
from forecourt.functions.text import strip
from forecourt.ingest.inbox import Inbox, drop_date
from forecourt.ingest.validation import OK, REQUIRED_COLUMNS, Delivery
from forecourt.session import create_small_df
from forecourt.sources.delimited import read_records


def find_pending_files(inbox: Inbox, file_date: date | str = "*") -> Delivery:
    """Find the daily files in the incoming directory, for all dates by default."""
    return Delivery(inbox.spark, inbox.waiting(file_date), inbox.csv_format)


def records_with_drop_date(delivery: Delivery) -> DataFrame:
    """Return the records with a `drop_date` column parsed from the file name."""
    return delivery.records.withColumn("drop_date", drop_date("file_name"))


def text_cells(delivery: Delivery) -> DataFrame:
    """Unpivot non-null cells to rows of column name and raw text, including unknown columns."""
    header_names = (
        name for header in delivery.headers.values() for name in header.names
    )
    column_names = list(dict.fromkeys([*REQUIRED_COLUMNS, *header_names]))
    aliases = [f"cell{index}" for index in range(len(column_names))]
    cell = explode(map_from_arrays(lit(column_names), array(*aliases))).alias(
        "column_name", "text"
    )
    return (
        read_records(
            delivery.spark, delivery.headers, column_names, delivery.csv_format
        )
        .toDF("file_name", "record_no", *aliases, "too_many_cells")
        .select("file_name", "record_no", cell)
        .filter(all_not_null("text"))
    )


def profile_headers(delivery: Delivery) -> DataFrame:
    """Return each file's normalized column names with their positions and non-null counts."""
    headers = create_small_df(
        delivery.spark,
        [
            (file.name, name, position)
            for file, header in delivery.headers.items()
            for position, name in enumerate(header.names, start=1)
        ],
        "file_name string, column_name string, position int",
    )
    non_null_counts = text_cells(delivery).groupBy("file_name", "column_name").count()
    profile = headers.join(non_null_counts, ["file_name", "column_name"], "left")
    return profile.select(*headers.columns, zeroifnull("count").alias("n_filled"))


def find_incomplete_files(delivery: Delivery) -> DataFrame:
    """Return files that lack required columns, with the missing names and blocked record counts."""
    incomplete_files = delivery.verdicts().filter(col("missing_columns") != "")
    return incomplete_files.select("file_name", "missing_columns", "rows_read")


def accepted_keys(delivery: Delivery) -> DataFrame:
    """Return the integer customer ids a load would affect, one per record with a non-null id."""
    accepted_files = [
        row.file_name for row in delivery.verdicts().collect() if row.status == OK
    ]
    customer_id = require_integer(strip("customer_id")).alias("customer_id")
    records = delivery.records.filter(col("file_name").isin(accepted_files)).filter(
        all_not_null("customer_id")
    )
    return records.select("file_name", "record_no", customer_id)
