"""Times without a zone, missing tables, stored columns and cohorts of known riders."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import hour_start, zoneless
from swapgrid.operators import cleaning, quality as checks
from swapgrid.plans import quality


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_ignore_clock_changes(new_york):
    row = new_york.sql("select timestamp_ntz'2024-03-10 02:30:00' as event_ts").select(hour_start().alias("h")).first()
    assert row["h"] == dt.datetime(2024, 3, 10, 2)


def test_full_hour_of_a_clock_change_is_valid_telemetry(new_york):
    rows = new_york.sql("select 'a' as station_id, timestamp_ntz'2024-03-10 02:00:00' as hour_start")
    assert rows.where(cleaning.telemetry_row_is_valid()).count() == 1


def test_fixed_moments_do_not_shift(new_york):
    assert new_york.range(1).select(zoneless(dt.datetime(2024, 1, 1)).cast("string")).first()[0] == "2024-01-01 00:00:00"


@pytest.mark.parametrize(
    "job",
    [
        quality.dataset_row_counts,
        quality.table_profile,
        quality.table_schema_catalog,
        quality.identifier_uniqueness,
        quality.source_range_checks,
        quality.timestamp_parse_checks,
    ],
)
def test_missing_table_is_an_error(spark, sf_tiny, job):
    source = tempfile.mkdtemp(prefix="swapgrid-partial-")
    shutil.copyfile(os.path.join(sf_tiny, "stations.parquet"), os.path.join(source, "stations.parquet"))
    with pytest.raises(AnalysisException):
        job(spark, source)


def test_stored_columns_are_reported(spark, sf_tiny):
    source = tempfile.mkdtemp(prefix="swapgrid-wider-")
    for name in os.listdir(sf_tiny):
        if name != "stations.parquet" and name.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf_tiny, name), os.path.join(source, name))
    wider = spark.read.parquet(os.path.join(sf_tiny, "stations.parquet")).withColumn("roof_type", F.lit("flat"))
    wider.write.parquet(os.path.join(source, "stations.parquet"))
    catalog = quality.table_schema_catalog(spark, source).where("dataset = 'stations'")
    assert "roof_type" in [row["column_name"] for row in catalog.collect()]
    assert quality.table_profile(spark, source).where("dataset = 'stations'").first()["columns"] == len(wider.columns)


def test_identifiers_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "rider_id string, station_id string, amount double")
    rows = checks.identifier_uniqueness({"trips": empty}).orderBy("column_name").collect()
    assert [tuple(row) for row in rows] == [("trips", "rider_id", 0, 0, 0), ("trips", "station_id", 0, 0, 0)]
