"""The delay report equals sorted lists of all delays, and subtotals add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.plans.delay_report import DELAY_REPORT_SQL, run_delay_report
from tests.conftest import duck_rows, rows_of


def test_report_and_subtotals(spark, data_dirs):
    for folder in data_dirs:
        report = run_delay_report(spark, folder).cache()
        assert rows_of(report) == duck_rows(DELAY_REPORT_SQL, {"flights": f"{folder}/flights.parquet"})
        whole = report.where("carrier IS NULL AND origin IS NULL AND month IS NULL").first()
        parts = report.where("carrier IS NOT NULL AND origin IS NOT NULL AND month IS NOT NULL").agg(F.sum("flights"), F.sum("cancelled")).first()
        assert tuple(parts) == (whole["flights"], whole["cancelled"])
