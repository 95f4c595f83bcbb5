"""What the nightly job will do with each row of the alert sheet, before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import upkeep
from vigil.plans.series_reports import REPORT_AS_OF
from vigil.sources.alerts import AlertSet
from vigil.sources.config import SCORED_TYPE, read_alert_sheet
from vigil.sources.tables import read_table


def nightly_run_plan(spark: SparkSession, base: str, sheet_path: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """``alert``, ``action`` and ``reason`` for every row of a sheet exported as CSV.

    'ignore' rows have another type, 'reject' rows can't run (for ``reason``);
    the other alerts need a first training, a refit, or only scoring.  The plan
    reads the model catalog and the log of ``base``, and trains and logs nothing.
    """
    sheet = read_alert_sheet(spark, sheet_path, "csv")
    alerts = AlertSet(spark, base, sheet=sheet)
    runnable, models = alerts.runnable_frame(), read_table(spark, base, "model_catalog")
    untrained = {r.alert_name for r in upkeep.refit_needed(runnable, models).collect()}
    stale = {r.alert_name for r in upkeep.stale_alerts(runnable, models, read_table(spark, base, "op_log"), as_of).collect()}
    other = F.coalesce(F.col("type") != SCORED_TYPE, F.lit(True))
    rows = [(r.alert, "ignore", None) for r in sheet.where(other).select("alert").collect()]
    rows += [(alert.alert, "reject", reason) for alert, reason in alerts.rejected]
    for alert in alerts.runnable:
        action = "train" if alert.alert_name in untrained else "refit" if alert.alert_name in stale else "score"
        rows.append((alert.alert, action, None))
    return spark.createDataFrame(rows, "alert string, action string, reason string")
