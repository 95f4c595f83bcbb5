"""Scored results: replaying scoring runs, classifying and publishing them.

A scoring run writes one batch per alert.  Batches upsert by
(alert_name, date_col, group_cols) and never delete; a batch holding two
different rows for one key is ambiguous and is rejected whole.  Replaying
all stored runs is one aggregation: every key keeps the row of the latest
successful batch that wrote it, picked with a max over a struct (partial
aggregation, so a hot alert does not concentrate in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from vigil.functions import classify

RESULT_KEY = ["alert_name", "date_col", "group_cols"]
RUN_VALUES = ["metric", "population", "is_anomaly", "lower_bound", "upper_bound",
              "anomaly_probability"]
BATCH = ["run_at", "alert_name"]


def scored_rows(runs: DataFrame) -> DataFrame:
    """Scored rows of the runs, exact copies once."""
    return runs.where(F.col("is_anomaly").isNotNull()).dropDuplicates()


def key_conflicts(runs: DataFrame) -> DataFrame:
    """Keys that appear with two or more different rows inside one batch."""
    return (scored_rows(runs)
            .groupBy("run_at", *RESULT_KEY)
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") >= 2))


def rejected_batches(runs: DataFrame) -> DataFrame:
    """Distinct (run_at, alert_name) batches that the merge rejects."""
    return key_conflicts(runs).select(*BATCH).distinct()


def written_rows(runs: DataFrame) -> DataFrame:
    """What the successful batches wrote: one row per batch and key."""
    return scored_rows(runs).join(rejected_batches(runs), BATCH, "left_anti")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Apply every batch in run order: the last successful write of each key wins."""
    ok = written_rows(runs)
    latest = F.max(F.struct("run_at", *RUN_VALUES)).alias("w")
    return (ok.groupBy(*RESULT_KEY).agg(latest)
            .select(*RESULT_KEY, *[F.col(f"w.{c}").alias(c) for c in RUN_VALUES],
                    F.col("w.run_at").alias("last_run_at")))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str] = RESULT_KEY) -> DataFrame:
    """Rows of ``updates`` replace matching rows of ``target``; others stay."""
    return (target.join(updates.select(*keys), [target[k].eqNullSafe(updates[k]) for k in keys],
                        "left_anti")
            .unionByName(updates.select(*target.columns)))


def _safe_predicate(frame: DataFrame, text: str | None) -> Column | None:
    """The alert's error check if it can be evaluated on ``frame``."""
    if text is None or not text.strip():
        return None
    try:
        frame.select(F.expr(text))
        return F.expr(text).cast("boolean")
    except AnalysisException:
        return None
    except Exception:
        return None


def classify_results(results: DataFrame, alerts: list) -> DataFrame:
    """Add direction, divergence, is_error and is_filtered per alert settings.

    ``alerts`` are resolved config rows; each alert's own error predicate and
    minimal divergence are applied through one CASE over ``alert_name``, so
    the results are scanned once whatever the number of alerts.
    """
    d = classify.direction(F.col("metric"), F.col("lower_bound"), F.col("upper_bound"))
    staged = results.withColumn("direction", d)
    staged = staged.withColumn("divergence", classify.divergence(
        F.col("metric"), F.col("lower_bound"), F.col("upper_bound"), F.col("direction")))
    err = F.lit(False)
    filt = F.lit(False)
    seen = set()
    err_cases, filt_cases = [], []
    for a in alerts:
        if a.alert_name is None or a.alert_name in seen:
            continue
        seen.add(a.alert_name)
        pred = _safe_predicate(staged.drop("divergence"), a.error_check)
        if pred is not None:
            err_cases.append((a.alert_name, pred))
        if a.minimal_divergence is not None:
            filt_cases.append((a.alert_name, F.col("divergence") < F.lit(float(a.minimal_divergence))))
    if err_cases:
        expr = F.when(F.col("alert_name") == err_cases[0][0], err_cases[0][1])
        for name, pred in err_cases[1:]:
            expr = expr.when(F.col("alert_name") == name, pred)
        err = expr.otherwise(F.lit(False))
    if filt_cases:
        expr = F.when(F.col("alert_name") == filt_cases[0][0], filt_cases[0][1])
        for name, pred in filt_cases[1:]:
            expr = expr.when(F.col("alert_name") == name, pred)
        filt = expr.otherwise(F.lit(False))
    return classify.with_error_flag(staged, err).withColumn("is_filtered", filt)


def anomaly_feed(classified: DataFrame) -> DataFrame:
    """Anomalous results not suppressed as too small (NULL filter leaves)."""
    return classified.where((F.col("is_anomaly") == True) & (F.col("is_filtered") == False))


def feed_changes(runs: DataFrame, alerts: list) -> DataFrame:
    """Keys that entered ('raised') or left ('cleared') the feed, with the batch that moved them.

    Every version of a key is classified and compared with the one before it;
    a key has one version per scoring run of its days, so its history is short.
    """
    versions = classify_results(written_rows(runs), alerts)
    shown = F.coalesce(F.col("is_anomaly") & ~F.col("is_filtered"), F.lit(False))
    before = F.lag("shown", 1, False).over(Window.partitionBy(*RESULT_KEY).orderBy("run_at"))
    return (versions.withColumn("shown", shown).withColumn("before", before).where(F.col("shown") != F.col("before"))
            .withColumn("change", F.when(F.col("shown"), F.lit("raised")).otherwise(F.lit("cleared")))
            .select("run_at", *RESULT_KEY, "change", "metric", "direction", "divergence"))


def superseded(versions: DataFrame, kind: str, as_of, retention_days: int) -> DataFrame:
    """Versions older than the retention period that a later one of their key replaced.

    ``versions`` has a result's key and ``version_at``; copies are one version.
    The latest version of a key is never listed, so removing the listed ones
    changes no merged result.
    """
    later = F.lead("version_at").over(Window.partitionBy(*RESULT_KEY).orderBy("version_at"))
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(int(retention_days)))
    return (versions.select(*RESULT_KEY, "version_at").distinct().withColumn("superseded_at", later)
            .where(F.col("superseded_at").isNotNull() & (F.col("version_at") < limit))
            .select(F.lit(kind).alias("kind"), "alert_name", "group_cols", "date_col", "version_at", "superseded_at"))


def feed_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("alert_name", "date_col").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.count(F.when(F.col("direction") == classify.HIGHER, 1)).alias("higher"),
        F.count(F.when(F.col("direction") == classify.LOWER, 1)).alias("lower"),
        F.count(F.when(F.col("is_error") == True, 1)).alias("errors"))


def latest_per_series(feed: DataFrame) -> DataFrame:
    last = F.max(F.struct("date_col", "metric", "direction", "divergence")).alias("l")
    return (feed.groupBy("alert_name", "group_cols")
            .agg(last, F.count(F.lit(1)).alias("anomalies"))
            .select("alert_name", "group_cols", "l.date_col", "l.metric", "l.direction",
                    "l.divergence", "anomalies"))


def restated_points(runs: DataFrame) -> DataFrame:
    """Keys whose scored metric changed between runs."""
    rows = runs.where(F.col("is_anomaly").isNotNull() & F.col("metric").isNotNull())
    return (rows.groupBy(*RESULT_KEY).agg(
        F.count_distinct("metric").alias("versions"),
        F.min("metric").alias("min_metric"), F.max("metric").alias("max_metric"),
        F.count_distinct("run_at").alias("runs"),
        F.min("run_at").alias("first_run_at"), F.max("run_at").alias("last_run_at"))
        .where(F.col("versions") >= 2))


def threshold_sensitivity(results: DataFrame, thresholds=(0.9, 0.95, 0.99, 0.999)) -> DataFrame:
    """Per alert and threshold: points and how many exceed the threshold.

    All thresholds are counted in one aggregation and unpivoted afterwards.
    """
    rows = results.where(F.col("anomaly_probability").isNotNull())
    aggs = [F.count(F.lit(1)).alias("points")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(F.col("anomaly_probability") > F.lit(float(t)), 1)).alias(f"f{i}"))
    per_alert = rows.groupBy("alert_name").agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                                         F.col(f"f{i}").alias("flagged"))
                                for i, t in enumerate(thresholds)])).alias("p")
    return per_alert.select("alert_name", "points", pairs).select(
        "alert_name", "p.threshold", "points", "p.flagged")


def explain_results(results: DataFrame, alerts: list) -> DataFrame:
    """Add each alert's display name (``alert``) and the ``explanation`` of its rows.

    All alerts are explained in one pass.  An alert whose own format can't be
    resolved, or that has no settings any more, gets the default text.
    """
    title, text = F.lit(None).cast("string"), explanation(None, None)
    for a in {a.alert_name: a for a in reversed(alerts) if a.alert_name is not None}.values():
        own = explanation(None, a.ml_columns)
        if a.explanation_format:
            try:
                custom = explanation(a.explanation_format, a.ml_columns)
                results.select(custom)
                own = custom
            except AnalysisException:
                pass
        title = F.when(F.col("alert_name") == a.alert_name, F.lit(a.alert)).otherwise(title)
        text = F.when(F.col("alert_name") == a.alert_name, own).otherwise(text)
    return results.withColumns({"alert": title, "explanation": text})


def explanation(fmt: str | None, ml_columns: list[str]) -> Column:
    """The alert's explanation text for each row.

    The default reads '<metrics> for <series> on <yyyy-MM-dd> is <metric>,
    range <lower>-<upper>' with bounds to two decimals.  A custom format is
    a Spark SQL argument list: a format string, then its arguments.
    """
    if fmt is None or not fmt.strip():
        return F.concat(
            F.lit("-".join(ml_columns or []) + " for "),
            classify.fmt_text(F.col("group_cols")), F.lit(" on "),
            F.coalesce(F.date_format("date_col", "yyyy-MM-dd"), F.lit("NULL")), F.lit(" is "),
            classify.fmt_text(F.col("metric")), F.lit(", range "),
            classify.fmt_number(F.col("lower_bound")), F.lit("-"),
            classify.fmt_number(F.col("upper_bound")))
    return F.expr(f"format_string({fmt})")
