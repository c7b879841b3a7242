"""Reader for a dealership data extract: a directory with one `<table>.parquet` per raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas

_INPUT_SCHEMAS = {spec.name: spec.ddl for spec in schemas.INPUT_TABLES}


@dataclass(frozen=True)
class Extract:
    """Reader for the tables in `folder`, each a single Parquet file or a Parquet directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema when available to skip schema inference."""
        reader = (
            self.spark.read.schema(_INPUT_SCHEMAS[name])
            if name in _INPUT_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @property
    def customers(self) -> DataFrame:
        """Raw customers, one row per registration."""
        return self.read(schemas.CUSTOMERS_RAW.name)

    @property
    def sales(self) -> DataFrame:
        """Raw sales, one row per recorded sale."""
        return self.read(schemas.SALES_RAW.name)

    @property
    def visits(self) -> DataFrame:
        """Raw service visits, one row per recorded visit."""
        return self.read(schemas.AFTER_SALES_RAW.name)

    @property
    def addresses(self) -> DataFrame:
        """Stored addresses, at most one row per customer."""
        return self.read(schemas.CUSTOMER_ADDRESSES.name)

    @property
    def address_updates(self) -> DataFrame:
        """Daily address updates, parsed but not yet cleaned or merged."""
        return self.read(schemas.ADDRESS_UPDATES.name)
