"""Network KPI and failure reports against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from swapgrid.operators import failures as fail_ops
from swapgrid.operators import network as net_ops
from swapgrid.plans import network as jobs

CASES = [
    (jobs.monthly_network_kpis, net_ops.MONTHLY_NETWORK_KPIS_SQL),
    (jobs.city_network_kpis, net_ops.CITY_NETWORK_KPIS_SQL),
    (jobs.station_network_kpis, net_ops.STATION_NETWORK_KPIS_SQL),
    (jobs.city_monthly_kpis, net_ops.CITY_MONTHLY_KPIS_SQL),
    (jobs.station_top10_completed, net_ops.STATION_TOP10_COMPLETED_SQL),
    (jobs.city_metric_ranks, net_ops.CITY_METRIC_RANKS_SQL),
    (jobs.station_top15_by_metric, net_ops.STATION_TOP15_BY_METRIC_SQL),
    (jobs.executive_kpis, net_ops.EXECUTIVE_KPIS_SQL),
    (jobs.station_locations, net_ops.STATION_LOCATIONS_SQL),
    (jobs.failure_monthly, fail_ops.FAILURE_MONTHLY_SQL),
    (jobs.failure_firmware, fail_ops.FAILURE_FIRMWARE_SQL),
    (jobs.failure_sync_mode, fail_ops.FAILURE_SYNC_MODE_SQL),
    (jobs.failure_city, fail_ops.FAILURE_CITY_SQL),
    (jobs.failure_station, fail_ops.FAILURE_STATION_SQL),
    (jobs.firmware_monthly_failures, fail_ops.FIRMWARE_MONTHLY_FAILURES_SQL),
    (jobs.station_failure_diagnostic, fail_ops.STATION_FAILURE_DIAGNOSTIC_SQL),
    (jobs.station_failure_checks, fail_ops.STATION_FAILURE_CHECKS_SQL),
    (jobs.station_failure_top10, fail_ops.STATION_FAILURE_TOP10_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql, tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[job.__name__ for job, _ in CASES[:4]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), odd, sql, tol=1e-9)
