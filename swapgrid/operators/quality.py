"""Data-quality and referential-integrity reports over the raw sources.

Each report is one pass over its table: many conditional counts in a single
aggregate.  Reports over several tables are unions of per-table aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from swapgrid.functions.dates import parse_text_date
from swapgrid.functions.outcomes import clean_label, count_where, is_completed, pct, zoneless
from swapgrid.functions.sqltext import cnt
from swapgrid.sources.schemas import SCHEMAS

PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2025, 7, 1)
MAX_PLAUSIBLE_KM = 300.0
# Rows whose keys one task tells apart in memory.
KEYS_PER_TASK = 500_000


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dataset_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, every row counted."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def _profile_one(name: str, df: DataFrame) -> DataFrame:
    """Profile of one table in one pass.

    Equal rows meet by a 128-bit fingerprint of all their values, so no other
    column is shuffled.  The fingerprint covers which cells are NULL, as a hash
    passes over them.  Rows that differ agree in it about once in 10**38 pairs.
    """
    n_cols = len(df.columns)
    nulls = [F.col(c).isNull() for c in df.columns]
    values = [*df.columns, *nulls]
    distinct_rows = (
        df.select(
            F.xxhash64(*values).alias("h1"),
            F.xxhash64(F.lit("again"), *values).alias("h2"),
            sum((null.cast("int") for null in nulls), F.lit(0)).alias("missing"),
        )
        .groupBy("h1", "h2", "missing")
        .agg(F.count("*").alias("copies"))
    )
    return distinct_rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("missing") * F.col("copies")), F.lit(0)).alias("missing_cells"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_rows"),
    ).select(
        F.lit(name).alias("dataset"),
        "rows",
        F.lit(n_cols).cast("int").alias("columns"),
        "missing_cells",
        pct(F.col("missing_cells"), F.col("rows") * F.lit(n_cols)).alias("missing_percentage"),
        "duplicate_rows",
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, NULL cells, NULL share of all cells and exact
    repeated rows."""
    return _union_all([_profile_one(name, df) for name, df in tables.items()])


def _distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """One row: the distinct values of the columns, rows with a NULL part left out.

    Nearly every row may be a group of its own.  A group holds no other figures,
    and a larger table is counted by more tasks, not by larger ones.
    """
    tasks = 1 + df.count() // KEYS_PER_TASK
    keys = df.select(*columns).dropna().repartition(tasks, *columns)
    return keys.distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))


def swap_events_quality(swaps: DataFrame, max_km: float = MAX_PLAUSIBLE_KM) -> DataFrame:
    """One-row quality summary of swap events."""
    c = F.col

    def outside_0_100(name: str) -> Column:
        return count_where((c(name) < 0) | (c(name) > 100))

    return swaps.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(c("event_id").isNull()).alias("missing_event_ids"),
        count_where(c("rider_id").isNull()).alias("missing_rider_ids"),
        count_where(c("station_id").isNull()).alias("missing_station_ids"),
        count_where(c("event_ts").isNull()).alias("missing_timestamps"),
        count_where(c("event_type").isNull()).alias("missing_event_types"),
        count_where(c("queue_wait_sec") < 0).alias("negative_queue_waits"),
        count_where(c("km_since_last_swap") < 0).alias("negative_km_readings"),
        count_where(c("km_since_last_swap") > max_km).alias("unusually_high_km_readings"),
        outside_0_100("soc_in_pct").alias("invalid_soc_in"),
        outside_0_100("soc_out_pct").alias("invalid_soc_out"),
        outside_0_100("soh_in_pct").alias("invalid_soh_in"),
        outside_0_100("soh_out_pct").alias("invalid_soh_out"),
        count_where(c("amount_charged_inr") < 0).alias("negative_charges"),
        count_where(c("discount_inr") < 0).alias("negative_discounts"),
        count_where(is_completed() & c("battery_out_id").isNull()).alias(
            "completed_without_output_battery"
        ),
    ).crossJoin(_distinct_keys(swaps, "event_id")).select(
        "total_rows",
        c("distinct_keys").alias("unique_event_ids"),
        (c("total_rows") - c("distinct_keys")).alias("duplicate_event_ids"),
        "missing_event_ids",
        "missing_rider_ids",
        "missing_station_ids",
        "missing_timestamps",
        "missing_event_types",
        "negative_queue_waits",
        "negative_km_readings",
        "unusually_high_km_readings",
        "invalid_soc_in",
        "invalid_soc_out",
        "invalid_soh_in",
        "invalid_soh_out",
        "negative_charges",
        "negative_discounts",
        "completed_without_output_battery",
    )


def event_type_distribution(swaps: DataFrame) -> DataFrame:
    """Count and share of each raw event_type value (NULL its own row)."""
    counts = swaps.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    # A window over the whole (tiny) aggregate gives the grand total.
    everything = Window.partitionBy()
    return counts.select(
        "event_type",
        "event_count",
        pct(F.col("event_count"), F.sum("event_count").over(everything)).alias("percentage"),
    )


def timestamp_range(
    swaps: DataFrame,
    period_start: dt.datetime = PERIOD_START,
    period_end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Earliest and latest event_ts and rows outside [period_start, period_end)."""
    ts = F.col("event_ts")
    start = zoneless(period_start)
    end = zoneless(period_end)
    return swaps.agg(
        F.min(ts).alias("earliest_event"),
        F.max(ts).alias("latest_event"),
        count_where(ts < start).alias("before_expected_period"),
        count_where(ts >= end).alias("after_expected_period"),
    )


def station_telemetry_quality(telemetry: DataFrame) -> DataFrame:
    """One-row quality summary of hourly telemetry.

    duplicate_station_hours = rows minus distinct (station_id, hour_start)
    pairs with both parts present, so rows with a NULL key part count too.
    """
    c = F.col
    return telemetry.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(c("station_id").isNull()).alias("missing_station_ids"),
        count_where(c("hour_start").isNull()).alias("missing_timestamps"),
        count_where((c("outage_minutes") < 0) | (c("outage_minutes") > 60)).alias(
            "invalid_outage_minutes"
        ),
        count_where(c("chargers_online") < 0).alias("negative_chargers_online"),
        count_where(c("packs_quarantined") < 0).alias("negative_quarantined_packs"),
        count_where(c("grid_kwh") < 0).alias("negative_grid_energy"),
        count_where(c("cabinet_temp_c") < c("ambient_temp_c")).alias("cabinet_cooler_than_ambient"),
    ).crossJoin(_distinct_keys(telemetry, "station_id", "hour_start")).select(
        "total_rows",
        (c("total_rows") - c("distinct_keys")).alias("duplicate_station_hours"),
        "missing_station_ids",
        "missing_timestamps",
        "invalid_outage_minutes",
        "negative_chargers_online",
        "negative_quarantined_packs",
        "negative_grid_energy",
        "cabinet_cooler_than_ambient",
    )


# (check label, swap column, master key kind) for the integrity report.
INTEGRITY_CHECKS = (
    ("Unknown rider IDs", "rider_id", "rider"),
    ("Unknown station IDs", "station_id", "station"),
    ("Unknown incoming battery IDs", "battery_in_id", "battery"),
    ("Unknown outgoing battery IDs", "battery_out_id", "battery"),
)


def reference_integrity(
    swaps: DataFrame, riders: DataFrame, stations: DataFrame, batteries: DataFrame
) -> DataFrame:
    """Swap rows whose rider, station or battery id is absent from its master.

    The four id columns are stacked into one stream, so the fact is scanned once.
    Its ids and those of the masters are counted in the same groups, which hold
    numbers and one id only: no join, no sort and little memory for each id.
    """
    masters = {"rider": riders, "station": stations, "battery": batteries}
    kinds = {kind: F.lit(i).cast("tinyint") for i, kind in enumerate(masters)}
    checks = [F.lit(i).cast("tinyint") for i in range(len(INTEGRITY_CHECKS))]
    ids = swaps.select(
        F.stack(
            F.lit(len(INTEGRITY_CHECKS)),
            *[part for check, (_, column, kind) in zip(checks, INTEGRITY_CHECKS) for part in (check, kinds[kind], F.col(column))],
        ).alias("check", "kind", "id")
    )
    for kind, master in masters.items():
        ids = ids.unionByName(master.select(F.lit(None).cast("tinyint").alias("check"), kinds[kind].alias("kind"), F.col(f"{kind}_id").alias("id")))
    per_id = (
        ids.where("id is not null")
        .groupBy("kind", "id")
        .agg(
            count_where(F.col("check").isNull()).alias("in_master"),
            *[count_where(F.col("check") == check).alias(f"c{i}") for i, check in enumerate(checks)],
        )
    )
    totals = per_id.where("in_master = 0").agg(
        *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(checks))]
    )
    return totals.select(
        F.stack(
            F.lit(len(INTEGRITY_CHECKS)),
            *[
                part
                for i, (label, _, _) in enumerate(INTEGRITY_CHECKS)
                for part in (F.lit(label), F.col(f"c{i}").cast("long"))
            ],
        ).alias("check_name", "issue_count")
    )


def station_reference_duplicates(stations: DataFrame) -> DataFrame:
    """Station ids on more than one station-master row."""
    return (
        stations.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("reference_rows"))
        .filter(F.col("reference_rows") > 1)
    )


def rider_master_coverage(riders: DataFrame, swaps: DataFrame) -> DataFrame:
    """Rider ids of swap events against the rider master, both directions,
    from one full outer join of the two distinct id sets."""
    master = riders.groupBy("rider_id").agg(F.count(F.lit(1)).alias("master_rows"))
    events = (
        swaps.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(F.lit(True).alias("in_events"))
    )
    both = master.join(events, on="rider_id", how="full_outer")
    in_master = F.col("master_rows").isNotNull() & F.col("rider_id").isNotNull()
    in_events = F.col("in_events").isNotNull()
    return both.agg(
        F.coalesce(F.sum("master_rows"), F.lit(0)).alias("master_rows"),
        count_where(in_master).alias("unique_master_riders"),
        count_where(in_events).alias("unique_event_riders"),
        count_where(in_events & F.col("master_rows").isNull()).alias(
            "event_riders_missing_from_master"
        ),
        count_where(in_master & ~in_events).alias("master_riders_without_events"),
    )


def identifier_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL, distinct and repeated values of every ``*_id`` column.

    Id columns of one table are stacked into (column_name, value) and counted
    per value first, so a hot id (the hub station) is combined map-side.
    """
    parts = []
    for name, df in tables.items():
        id_cols = [c for c in df.columns if c.endswith("_id")]
        if not id_cols:
            continue
        stacked = df.select(
            F.stack(
                F.lit(len(id_cols)),
                *[p for c in id_cols for p in (F.lit(c), F.col(c).cast("string"))],
            ).alias("column_name", "value")
        )
        per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_column = per_value.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias(
                "non_null_values"
            ),
            F.count("value").alias("unique_values"),
        )
        columns = df.sparkSession.range(1).select(
            F.explode(F.array(*map(F.lit, id_cols))).alias("column_name")
        )
        counted = columns.join(per_column, "column_name", "left").fillna(0)  # no row, no count
        parts.append(
            counted.select(
                F.lit(name).alias("dataset"),
                "column_name",
                "non_null_values",
                "unique_values",
                (F.col("non_null_values") - F.col("unique_values")).alias("duplicate_values"),
            )
        )
    return _union_all(parts)


def _range_rules(column: str) -> list[tuple[str, Column]]:
    name = column.lower()
    c = F.col(column)
    rules = []
    if any(token in name for token in ("km", "distance", "odometer")):
        rules.append(("negative", c < 0))
    if "soc" in name or "soh" in name:
        rules.append(("outside_0_100", (c < 0) | (c > 100)))
    if "latitude" in name:
        rules.append(("outside_90", F.abs(c) > 90))
    if "longitude" in name:
        rules.append(("outside_180", F.abs(c) > 180))
    return rules


def source_range_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Impossible distance, charge, health and coordinate values, with the
    checks chosen from numeric column names; zero-violation checks included."""
    parts = []
    for name, df in tables.items():
        checks = [
            (column.name, check, predicate)
            for column in df.schema.fields
            if isinstance(column.dataType, NumericType)
            for check, predicate in _range_rules(column.name)
        ]
        if not checks:
            continue
        counts = df.agg(
            *[count_where(pred).alias(f"v{i}") for i, (_, _, pred) in enumerate(checks)]
        )
        parts.append(
            counts.select(
                F.lit(name).alias("dataset"),
                F.stack(
                    F.lit(len(checks)),
                    *[
                        p
                        for i, (column, check, _) in enumerate(checks)
                        for p in (F.lit(column), F.lit(check), F.col(f"v{i}"))
                    ],
                ).alias("column_name", "check", "violations"),
            )
        )
    return _union_all(parts)


def _is_time_column(name: str) -> bool:
    return name.endswith("_ts") or name.endswith("_date") or name == "hour_start"


def timestamp_parse_checks(
    tables: Mapping[str, DataFrame], as_of: dt.datetime = PERIOD_END
) -> DataFrame:
    """Per date or time column: values missing or not a real yyyy-MM-dd date
    (text columns), and parsed values later than ``as_of``."""
    limit = zoneless(as_of)
    parts = []
    for name, df in tables.items():
        columns = [f for f in df.schema.fields if _is_time_column(f.name)]
        if not columns:
            continue
        measures = []
        for i, field in enumerate(columns):
            if isinstance(field.dataType, StringType):
                parsed = parse_text_date(field.name).cast("timestamp_ntz")
            elif isinstance(field.dataType, DateType):
                parsed = F.col(field.name).cast("timestamp_ntz")
            elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
                parsed = F.col(field.name).cast("timestamp_ntz")
            else:
                continue
            measures.append((field.name, i, parsed))
        counts = df.agg(
            *[
                agg
                for _, i, parsed in measures
                for agg in (
                    count_where(parsed.isNull()).alias(f"u{i}"),
                    count_where(parsed > limit).alias(f"f{i}"),
                )
            ]
        )
        parts.append(
            counts.select(
                F.lit(name).alias("dataset"),
                F.stack(
                    F.lit(len(measures)),
                    *[
                        p
                        for column, i, _ in measures
                        for p in (F.lit(column), F.col(f"u{i}"), F.col(f"f{i}"))
                    ],
                ).alias("column_name", "unparsed_values", "future_values"),
            )
        )
    return _union_all(parts)


def firmware_timestamp_span(swaps: DataFrame) -> DataFrame:
    """First and last sighting of each station firmware, with event and
    station counts."""
    return swaps.groupBy(clean_label("station_firmware").alias("firmware")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("station_id").alias("stations"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def table_schema_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and Spark SQL type names of every table, one row each.

    Built from table schemas (metadata only, a few rows per table) as a
    literal array expanded on the JVM side."""
    rows = [
        F.struct(
            F.lit(name).alias("dataset"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("int").alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
        )
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    if not rows:
        return spark.createDataFrame(
            [], "dataset string, column_name string, ordinal int, column_type string"
        )
    return spark.range(1).select(F.inline(F.array(*rows)))


def quality_long_table(
    swap_quality: DataFrame,
    telemetry_quality: DataFrame,
    integrity: DataFrame,
    ts_range: DataFrame,
) -> DataFrame:
    """All quality counts as (report, metric, value) rows."""

    def melt(report: str, df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.stack(
                F.lit(len(columns)),
                *[p for c in columns for p in (F.lit(c), F.col(c).cast("long"))],
            ).alias("metric", "value"),
        )

    return _union_all(
        [
            melt("swap_events_quality", swap_quality, swap_quality.columns),
            melt("station_telemetry_quality", telemetry_quality, telemetry_quality.columns),
            integrity.select(
                F.lit("reference_integrity").alias("report"),
                F.col("check_name").alias("metric"),
                F.col("issue_count").cast("long").alias("value"),
            ),
            melt("timestamp_range", ts_range, ["before_expected_period", "after_expected_period"]),
        ]
    )


# Reference SQL (DuckDB) stating what the reports above return.

DATASET_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM {name}" for name in SCHEMAS
)


def _profile_sql(name: str) -> str:
    cols = SCHEMAS[name].fieldNames()
    nulls = " + ".join(f"({c} IS NULL)::BIGINT" for c in cols)
    return (
        f"SELECT '{name}' AS dataset, count(*) AS rows, {len(cols)}::INT AS columns, "
        f"coalesce(sum({nulls}), 0)::BIGINT AS missing_cells, "
        f"round(100.0::DOUBLE * coalesce(sum({nulls}), 0) / nullif(count(*) * {len(cols)}, 0), 2) "
        f"AS missing_percentage, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows "
        f"FROM {name}"
    )


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in SCHEMAS)

SWAP_EVENTS_QUALITY_SQL = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT event_id) AS unique_event_ids,
       count(*) - count(DISTINCT event_id) AS duplicate_event_ids,
       {cnt("event_id IS NULL")} AS missing_event_ids,
       {cnt("rider_id IS NULL")} AS missing_rider_ids,
       {cnt("station_id IS NULL")} AS missing_station_ids,
       {cnt("event_ts IS NULL")} AS missing_timestamps,
       {cnt("event_type IS NULL")} AS missing_event_types,
       {cnt("queue_wait_sec < 0")} AS negative_queue_waits,
       {cnt("km_since_last_swap < 0")} AS negative_km_readings,
       {cnt("km_since_last_swap > 300")} AS unusually_high_km_readings,
       {cnt("soc_in_pct < 0 OR soc_in_pct > 100")} AS invalid_soc_in,
       {cnt("soc_out_pct < 0 OR soc_out_pct > 100")} AS invalid_soc_out,
       {cnt("soh_in_pct < 0 OR soh_in_pct > 100")} AS invalid_soh_in,
       {cnt("soh_out_pct < 0 OR soh_out_pct > 100")} AS invalid_soh_out,
       {cnt("amount_charged_inr < 0")} AS negative_charges,
       {cnt("discount_inr < 0")} AS negative_discounts,
       {cnt("event_type = 'swap_completed' AND battery_out_id IS NULL")} AS completed_without_output_battery
FROM swap_events
"""

EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*) AS event_count,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM swap_events GROUP BY event_type
"""

TIMESTAMP_RANGE_SQL = f"""
SELECT min(event_ts) AS earliest_event, max(event_ts) AS latest_event,
       {cnt("event_ts < TIMESTAMP '2024-01-01 00:00:00'")} AS before_expected_period,
       {cnt("event_ts >= TIMESTAMP '2025-07-01 00:00:00'")} AS after_expected_period
FROM swap_events
"""

STATION_TELEMETRY_QUALITY_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT station_id, hour_start
                   FROM station_hourly_status
                   WHERE station_id IS NOT NULL AND hour_start IS NOT NULL)) AS duplicate_station_hours,
       {cnt("station_id IS NULL")} AS missing_station_ids,
       {cnt("hour_start IS NULL")} AS missing_timestamps,
       {cnt("outage_minutes < 0 OR outage_minutes > 60")} AS invalid_outage_minutes,
       {cnt("chargers_online < 0")} AS negative_chargers_online,
       {cnt("packs_quarantined < 0")} AS negative_quarantined_packs,
       {cnt("grid_kwh < 0")} AS negative_grid_energy,
       {cnt("cabinet_temp_c < ambient_temp_c")} AS cabinet_cooler_than_ambient
FROM station_hourly_status
"""

REFERENCE_INTEGRITY_SQL = """
SELECT 'Unknown rider IDs' AS check_name, count(*) AS issue_count FROM swap_events
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
UNION ALL
SELECT 'Unknown station IDs', count(*) FROM swap_events
WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
UNION ALL
SELECT 'Unknown incoming battery IDs', count(*) FROM swap_events
WHERE battery_in_id IS NOT NULL
  AND battery_in_id NOT IN (SELECT battery_id FROM batteries WHERE battery_id IS NOT NULL)
UNION ALL
SELECT 'Unknown outgoing battery IDs', count(*) FROM swap_events
WHERE battery_out_id IS NOT NULL
  AND battery_out_id NOT IN (SELECT battery_id FROM batteries WHERE battery_id IS NOT NULL)
"""

STATION_REFERENCE_DUPLICATES_SQL = """
SELECT station_id, count(*) AS reference_rows FROM stations
GROUP BY station_id HAVING count(*) > 1
"""

RIDER_MASTER_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT rider_id FROM riders WHERE rider_id IS NOT NULL),
     e AS (SELECT DISTINCT rider_id FROM swap_events WHERE rider_id IS NOT NULL)
SELECT (SELECT count(*) FROM riders) AS master_rows,
       (SELECT count(*) FROM m) AS unique_master_riders,
       (SELECT count(*) FROM e) AS unique_event_riders,
       (SELECT count(*) FROM e WHERE rider_id NOT IN (SELECT rider_id FROM m))
           AS event_riders_missing_from_master,
       (SELECT count(*) FROM m WHERE rider_id NOT IN (SELECT rider_id FROM e))
           AS master_riders_without_events
"""

_ID_TABLES = (
    "swap_events",
    "station_hourly_status",
    "stations",
    "riders",
    "batteries",
    "support_tickets",
    "fleet_partners",
)

IDENTIFIER_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, '{c}' AS column_name, count({c}) AS non_null_values, "
    f"count(DISTINCT {c}) AS unique_values, count({c}) - count(DISTINCT {c}) AS duplicate_values "
    f"FROM {name}"
    for name in _ID_TABLES
    for c in SCHEMAS[name].fieldNames()
    if c.endswith("_id")
)

SOURCE_RANGE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, '{check}' AS \"check\", "
    f"{cnt(pred)} AS violations FROM {t}"
    for t, c, check, pred in (
        ("swap_events", "km_since_last_swap", "negative", "km_since_last_swap < 0"),
        ("swap_events", "soc_in_pct", "outside_0_100", "soc_in_pct < 0 OR soc_in_pct > 100"),
        ("swap_events", "soc_out_pct", "outside_0_100", "soc_out_pct < 0 OR soc_out_pct > 100"),
        ("swap_events", "soh_in_pct", "outside_0_100", "soh_in_pct < 0 OR soh_in_pct > 100"),
        ("swap_events", "soh_out_pct", "outside_0_100", "soh_out_pct < 0 OR soh_out_pct > 100"),
        ("stations", "latitude", "outside_90", "abs(latitude) > 90"),
        ("stations", "longitude", "outside_180", "abs(longitude) > 180"),
    )
)


def _text_date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime(trim({col}), '%Y-%m-%d')::DATE END"
    )


_AS_OF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

TIMESTAMP_PARSE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, {cnt(f'({v}) IS NULL')} AS unparsed_values, "
    f"{cnt(f'CAST({v} AS TIMESTAMP) > {_AS_OF_SQL}')} AS future_values FROM {t}"
    for t, c, v in (
        ("swap_events", "event_ts", "event_ts"),
        ("station_hourly_status", "hour_start", "hour_start"),
        ("stations", "opened_date", "opened_date"),
        ("riders", "signup_date", "signup_date"),
        ("batteries", "manufacture_date", _text_date_sql("manufacture_date")),
        ("batteries", "commission_date", _text_date_sql("commission_date")),
        ("batteries", "retired_date", _text_date_sql("retired_date")),
        ("support_tickets", "created_ts", "created_ts"),
        ("support_tickets", "resolved_ts", "resolved_ts"),
    )
)

FIRMWARE_TIMESTAMP_SPAN_SQL = """
SELECT coalesce(nullif(trim(station_firmware), ''), 'Unknown') AS firmware,
       count(*) AS events, count(DISTINCT station_id) AS stations,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM swap_events GROUP BY 1
"""
