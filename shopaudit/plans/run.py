"""Entry point: run every audit report for one window and write each one out.

Every report is written to a new folder and then recorded in a log table, with the parameters
that it was made with.  Readers ask the log for the latest output (``read_audit_report``), so
they never see a partial report, and a later run for the same end date replaces an earlier one
the moment it is recorded.  ``resume=True`` skips reports whose latest output was made with
the same parameters, so a stopped run redoes only what it had not finished.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopaudit.params import DEFAULT_SCOPE, HOODIES, AuditScope
from shopaudit.plans.markets import china_delivery_focus, japan_brasil_comparison
from shopaudit.plans.returns import return_seasonality, returns_impact_monthly
from shopaudit.plans.scorecards import monthly_country_scorecard, settled_monthly_scorecard
from shopaudit.plans.segments import gender_margin_share, january_channel_returns
from shopaudit.session import scratch_path

AUDIT_REPORTS = {
    "monthly_country_scorecard": monthly_country_scorecard,
    "settled_monthly_scorecard": settled_monthly_scorecard,
    "returns_impact_monthly": returns_impact_monthly,
    "gender_margin_share": gender_margin_share,
    "return_seasonality": return_seasonality,
    "january_channel_returns": january_channel_returns,
    "china_delivery_focus": china_delivery_focus,
    "japan_brasil_comparison": japan_brasil_comparison,
}

RUN_SCHEMA = StructType([StructField("report", StringType(), False),
                         StructField("rows", LongType(), False)])
LOG_SCHEMA = ("report string, category string, start_date date, end_date date, rate double, "
              "rows long, path string, finished timestamp")


def audit_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished report; empty before the first."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(out_dir, "audit_log"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def latest_output(spark: SparkSession, out_dir: str, report: str, end: dt.date) -> Row | None:
    """The log's latest row for a report and window end."""
    return (audit_log(spark, out_dir).where((F.col("report") == report) & (F.col("end_date") == end))
            .orderBy(F.desc("finished")).first())


def read_audit_report(spark: SparkSession, out_dir: str, report: str, end: dt.date) -> DataFrame:
    found = latest_output(spark, out_dir, report, end)
    if found is None:
        raise LookupError(f"{out_dir} holds no finished {report} for {end}")
    return spark.read.parquet(found.path)


def write_audit_reports(spark: SparkSession, base_dir: str, out_dir: str,
                        category: str = HOODIES, start: dt.date = DEFAULT_SCOPE.start,
                        end: dt.date | None = None, rate: float = DEFAULT_SCOPE.return_cost_rate,
                        resume: bool = False) -> list[tuple[str, int]]:
    """Run the audit reports for one window and write each to its own output.

    ``end`` of ``None`` is today, fixed once for the whole run.  Returns the rows written
    per report (counted from the committed output).
    """
    scope = AuditScope(category=category, start=start, end=end, return_cost_rate=rate)
    made_with = (scope.category, scope.start, scope.end, scope.return_cost_rate)
    run = os.path.join(out_dir, f"end_date={scope.end.isoformat()}", uuid.uuid4().hex[:12])
    written = []
    for name, report in AUDIT_REPORTS.items():
        found = latest_output(spark, out_dir, name, scope.end) if resume else None
        if found is None or (found.category, found.start_date, found.end_date, found.rate) != made_with:
            path = os.path.join(run, name)
            report(spark, base_dir, scope).write.parquet(path)
            rows = spark.read.parquet(path).count()
            entry = (name, *made_with, rows, path, dt.datetime.now())
            (spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append")
             .parquet(os.path.join(out_dir, "audit_log")))
        else:
            rows = found.rows
        written.append((name, rows))
    return written


def run_audit_reports(spark: SparkSession, base_dir: str,
                      scope: AuditScope = DEFAULT_SCOPE) -> DataFrame:
    """Run every audit report into a fresh output folder and return rows per report."""
    rows = write_audit_reports(spark, base_dir, scratch_path(spark, "audit-reports"),
                               category=scope.category, start=scope.start, end=scope.end,
                               rate=scope.return_cost_rate)
    return spark.createDataFrame(rows, RUN_SCHEMA)
