"""Loading small CSV exports with every odd kind of field (all values are made up)."""

from __future__ import annotations

import gzip
import tempfile

from swapgrid.sources.csv_load import load_csv_exports


def test_odd_fields(spark):
    source, folder = (tempfile.mkdtemp(prefix="swapgrid-csv-") for _ in range(2))
    header = "battery_id,pack_type,supplier,manufacturing_lot,manufacture_date,commission_date,retired_date,retirement_reason,rated_capacity_kwh,purchase_cost_inr,initial_soh_pct,current_soh_pct\n"
    with gzip.open(f"{source}/batteries.csv.gz", "wt") as out:
        out.write(header + 'B1,"2W, ""new""",, L1 ,2023-02-30, 2024-01-05,"  ","",1.5,x,99,98\nB2,3W\n')
    with open(f"{source}/support_tickets.csv", "w") as out:
        out.write("ticket_id,rider_id,station_id,created_ts,category,priority,status,resolved_ts,description\n")
        out.write('7,R1,S1,2024-03-10T02:30:00,app,high,open,,"first line\nsecond, line"\n8,R1,S1,2024-03-10 02:30:00.25,app,high,open,soon,\n')
    found = {(r["dataset"], r["column_name"]): r for r in load_csv_exports(spark, source, folder).collect()}
    assert {name for name, _ in found} == {"batteries", "support_tickets"}
    counts = lambda *key: tuple(found[key])[3:]
    assert counts("batteries", "manufacture_date") == (2, 0, 1, None)
    assert counts("batteries", "commission_date") == (2, 1, 0, None)
    assert counts("batteries", "retired_date") == (2, 0, 0, None)
    assert counts("batteries", "pack_type") == (2, 2, 0, 11)
    assert counts("batteries", "manufacturing_lot") == (2, 1, 0, 4)
    assert counts("support_tickets", "created_ts") == (2, 2, 0, None)
    assert counts("support_tickets", "resolved_ts") == (2, 0, 1, None)
    assert counts("support_tickets", "description") == (2, 1, 0, 23)
    quarantined = spark.read.parquet(f"{folder}/batteries_quarantine").first()
    assert [(r["column_name"], r["value"]) for r in quarantined["rejected"]] == [("manufacture_date", "2023-02-30"), ("purchase_cost_inr", "x")]


def test_line_break_in_a_name(spark):
    source, folder = (tempfile.mkdtemp(prefix="swapgrid-csv-") for _ in range(2))
    with open(f"{source}/stations.csv", "w") as out:
        out.write("station_id,station_name,city,latitude,longitude,opened_date,charger_count,operator_model\n")
        out.write('S1,"North\nGate",Pune,18.5,73.8,2024-01-05,4,own\nS2,Plain,Pune,18.6,73.9,2024-01-06,5,own\n')
    assert {row["row_count"] for row in load_csv_exports(spark, source, folder).collect()} == {2}
    assert {row["station_name"] for row in spark.read.parquet(f"{folder}/stations").collect()} == {"North\nGate", "Plain"}


def test_report_is_counted_while_the_table_is_written(spark):
    source, folder = (tempfile.mkdtemp(prefix="swapgrid-csv-") for _ in range(2))
    with open(f"{source}/city_daily_context.csv", "w") as out:
        out.write("city,context_date,rain_mm,max_temp_c,min_temp_c,is_public_holiday,aqi\nPune,2024-01-05,0.5,30,20,true,80\n,,,,,,\n")
    open(f"{source}/riders.csv", "w").close()
    report = load_csv_exports(spark, source, folder)
    assert report.inputFiles() == []  # no table is read again for it
    assert {(r["dataset"], r["row_count"], r["rejected_values"]) for r in report.collect()} == {("city_daily_context", 2, 0), ("riders", 0, 0)}
    for name in ("city_daily_context", "riders"):
        quarantine = spark.read.parquet(f"{folder}/{name}_quarantine")
        assert quarantine.count() == 0 and quarantine.schema == spark.read.parquet(f"{folder}/{name}").schema
