"""Readers for the raw sources.

Each source is one Parquet file or folder named ``<table>.parquet`` below a
source folder; raw exports may be ``<table>.csv`` until they are ingested.  Reads always use the declared schema, so no footer sampling or
inference happens and a changed file type fails loudly.  Column pruning and
filter push-down reach the Parquet scan because every operator stays a plain
DataFrame expression.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swapgrid.sources.schemas import SCHEMAS, TABLE_NAMES

#: Tables with names or other text that may hold line breaks within quotes.  Swap
#: events and telemetry have none, so their files can be split.
FREE_TEXT_TABLES = ("support_tickets", "stations", "fleet_partners", "batteries", "riders")
#: Column with the raw text of CSV lines that do not fit their table's schema.
REJECTED_LINE = "rejected_line"


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw source below ``source_dir``."""
    return posixpath.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_csv_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source from its CSV export, with lines that do not fit the schema in `REJECTED_LINE`."""
    path = posixpath.join(source_dir, f"{name}.csv")
    return read_csv_table(spark, path, SCHEMAS[name], REJECTED_LINE, multi_line=name in FREE_TEXT_TABLES)


def try_read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read one raw source from Parquet or else from CSV; None when it has neither."""
    for read in (read_table, read_csv_export):
        try:
            return read(spark, source_dir, name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def load_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """Read every named source; a missing one is an error."""
    return {name: read_table(spark, source_dir, name) for name in names}


def load_stored_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """Read every named source with the columns and types its files have."""
    return {name: spark.read.parquet(table_path(source_dir, name)) for name in names}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    corrupt_column: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a raw CSV export with a tolerant dialect and a declared schema.

    Header row, ``"`` as both quote and escape (so ``a ""q"" b`` reads as
    ``a "q" b``), permissive mode: short rows are padded with NULL and a value
    that does not fit its type becomes NULL instead of failing the job.  With
    ``corrupt_column`` the raw text of such rows is kept for inspection.  Times
    have a blank or a ``T`` after the date.  Set ``multi_line`` for tables whose
    quoted text holds line breaks; their files are then not split.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd[' ']['T'][HH:mm:ss[.SSSSSS]]")
        .option("dateFormat", "yyyy-MM-dd")
    )
    if corrupt_column:
        from pyspark.sql.types import StringType, StructField

        schema = StructType(list(schema.fields) + [StructField(corrupt_column, StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


class SourceTables:
    """Lazily read raw sources of one folder, each at most once per object."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def swap_events(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "swap_events")

    @cached_property
    def station_hourly_status(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "station_hourly_status")

    @cached_property
    def stations(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "stations")

    @cached_property
    def riders(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "riders")

    @cached_property
    def batteries(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "batteries")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "support_tickets")

    @cached_property
    def city_daily_context(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "city_daily_context")

    @cached_property
    def fleet_partners(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fleet_partners")
