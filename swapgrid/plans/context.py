"""Jobs that set swap outcomes against support tickets, city weather and
calendar, and fleet-partner contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import context
from swapgrid.sources.tables import SourceTables


def support_ticket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.support_ticket_summary(SourceTables(spark, source_dir).support_tickets)


def station_ticket_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return context.station_ticket_rates(t.support_tickets, t.swap_events)


def city_daily_swap_context(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return context.city_daily_swap_context(t.swap_events, t.stations, t.city_daily_context)


def failure_rates_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.failure_rates_by_weather(city_daily_swap_context(spark, source_dir))


def fleet_partner_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return context.fleet_partner_activity(t.swap_events, t.riders, t.fleet_partners)
