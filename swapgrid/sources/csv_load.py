"""Loading raw CSV exports into typed tables.

Every field is read as text and then converted, so that a value that does not
fit its type can be told from an empty field.  Each export is read once: the
report is counted while its typed table is written.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType, TimestampNTZType

from swapgrid.functions.dates import parse_text_date
from swapgrid.sources.schemas import SCHEMAS, TABLE_NAMES
from swapgrid.sources.tables import FREE_TEXT_TABLES, read_csv_table

log = logging.getLogger(__name__)

#: Columns that are text in the raw table and dates once loaded.
DATE_COLUMNS = {"batteries": ("manufacture_date", "commission_date", "retired_date")}
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
#: Column of a typed table with the (column_name, value) of what did not fit; null if all did.
REJECTED = "rejected"
REPORT_SCHEMA = (
    "dataset string, column_name string, column_type string, row_count bigint, "
    "filled_values bigint, rejected_values bigint, text_characters bigint"
)


def loaded_schema(name: str) -> StructType:
    """Columns and types that an export is loaded with."""
    dates = DATE_COLUMNS.get(name, ())
    return StructType([StructField(f.name, DateType() if f.name in dates else f.dataType) for f in SCHEMAS[name]])


def _converted(text: Column, to: DataType) -> Column:
    if isinstance(to, StringType):
        return text
    if isinstance(to, DateType):
        return parse_text_date(text)
    if isinstance(to, TimestampNTZType):
        return F.when(text.rlike(TIME_TEXT), F.translate(text, "T", " ").try_cast(to))
    return text.try_cast(to)


def typed_table(raw: DataFrame, schema: StructType) -> DataFrame:
    """Text columns converted to `schema`, and what did not fit in `REJECTED`."""

    def filled(field: StructField) -> Column:
        text = F.trim(F.col(field.name)) if isinstance(field.dataType, DateType) else F.col(field.name)
        return F.when(text != "", F.col(field.name))

    parsed = [f for f in schema if not isinstance(f.dataType, StringType)]
    text_of = lambda field: F.col(f"{field.name}_text")
    both = raw.select(*[_converted(filled(f), f.dataType).alias(f.name) for f in schema], *[filled(f).alias(f"{f.name}_text") for f in parsed])
    misfits = [
        F.when(text_of(f).isNotNull() & F.col(f.name).isNull(), F.struct(F.lit(f.name).alias("column_name"), text_of(f).alias("value")))
        for f in parsed
    ]
    return both.select(*schema.names, F.when(F.coalesce(*misfits).isNotNull(), F.array_compact(F.array(*misfits))).alias(REJECTED))


def _column_facts(name: str, schema: StructType) -> Column:
    """The report's rows on a typed table, as one aggregate."""

    def facts(field: StructField) -> Column:
        is_text = isinstance(field.dataType, StringType)
        rejected = F.count_if(F.array_contains(f"{REJECTED}.column_name", field.name))
        return F.struct(
            F.lit(name).alias("dataset"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count(F.lit(1)).alias("row_count"), F.count(field.name).alias("filled_values"), rejected.alias("rejected_values"),
            (F.coalesce(F.sum(F.length(field.name)), F.lit(0)) if is_text else F.lit(None)).cast("bigint").alias("text_characters"),
        )

    return F.array(*map(facts, schema))


def _read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """All fields of `<name>.csv` or the compressed `<name>.csv.gz` as text; None without either."""
    text = StructType([StructField(f.name, StringType()) for f in SCHEMAS[name]])
    for ending in ("csv", "csv.gz"):
        try:
            return read_csv_table(spark, posixpath.join(source_dir, f"{name}.{ending}"), text, multi_line=name in FREE_TEXT_TABLES)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def load_csv_exports(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Load the CSV export of every source into a typed table below `folder` and report on each column.

    Records with values that do not fit are also written to `<table>_quarantine`.
    A missing export is logged and skipped.  Empty fields load as null, and so
    do fields missing at a record's end.
    """
    report, exports = [], {name: _read_export(spark, source_dir, name) for name in TABLE_NAMES}
    for name, raw in exports.items():
        if raw is None:
            log.warning("no CSV export of %s below %s; skipped", name, source_dir)
            continue
        schema, path, seen = loaded_schema(name), posixpath.join(folder, name), Observation()
        facts = _column_facts(name, schema).alias("facts")
        typed_table(raw, schema).observe(seen, facts, F.count(REJECTED).alias("quarantined")).write.mode("overwrite").parquet(path)
        # without a record to quarantine, an empty table is written and nothing is read again
        rejected = F.col(REJECTED).isNotNull() if seen.get["quarantined"] else F.lit(False)
        spark.read.parquet(path).where(rejected).write.mode("overwrite").parquet(f"{path}_quarantine")
        report += seen.get["facts"]
    return spark.createDataFrame(report, REPORT_SCHEMA)
