"""Scoring job: score every runnable alert with its stored model and upsert.

For all alerts of one source, one lazy plan reads their current windows,
joins the points to the stored bands of their models on (series, time) -
training points and forecast steps alike - and classifies, explains and
upserts the scored points into the results table.  Points no band covers
(unknown series or beyond the horizon) stay unscored and are
counted.  The run first logs an INFO entry for every alert.  If a source's
alerts can't be scored together, each is scored alone: one that fails is logged
at once as an ERROR entry with the message and the others continue.  The counts
of scored points are logged at the end.  Rerunning with the same ``run_at``
rewrites the same results and adds no log entries, so an interrupted run can
simply be started again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.stats import band_columns, band_z
from vigil.jobs.store import RESULT_COLUMNS, RESULT_KEY, Store
from vigil.operators import series, steps
from vigil.operators import scoring as scoring_ops
from vigil.session import shared_root, stored
from vigil.sources.alerts import AlertSet, by_source
from vigil.sources.config import parse_settings, settings_match

UPDATE_OP = "anomaly_update"
PARALLEL_SOURCES = 4
SERIES = ("alert_name", "group_cols")


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def score_points(points: DataFrame, bands: DataFrame, alerts: list) -> DataFrame:
    """Join the points of ``alerts`` to bands on (alert_name, group_cols, date_col) and score them.

    In-sample and forecast rows sit in one band table and never share a
    time, so one left join performs in-sample detection, detection of new
    points and the join back to the source at once.  Points without a band
    row keep NULL scores (``is_anomaly`` NULL).
    """
    key = [*SERIES, "date_col"]
    b = bands.select(*key, F.col("expected").alias("_expected"), F.col("stderr").alias("_stderr"))
    z = series.of_alert(alerts, lambda a: band_z(a.anomaly_threshold))
    scores = band_columns(F.col("metric"), F.col("_expected"), F.col("_stderr"), z)
    return points.join(b, key, "left").withColumns(scores).drop("_expected", "_stderr")


def step_points(points: DataFrame, keys: tuple[str, ...] = ("group_cols",)) -> DataFrame:
    """One point per series (a value of ``keys``) and time, as the model sees it.

    Models are fitted on the per-step mean of the finite metrics (see
    ``grid.regularize``), so a source with several rows per key and time
    (several shops of one zone, restated loads) is scored on that mean, with
    the populations summed and each other source column's least value.
    """
    others = [c for c in points.columns if c not in (*keys, "date_col", "metric", "population")]
    return (points.groupBy(*keys, "date_col")
            .agg(F.avg(F.when(series.finite(F.col("metric")), F.col("metric"))).alias("metric"),
                 F.sum("population").alias("population"),
                 *[F.min(F.col(f"`{c}`")).alias(c) for c in others]))


def on_model_steps(points: DataFrame, models: DataFrame, keys: tuple[str, ...] = ("group_cols",)) -> DataFrame:
    """Give each point the time of the model's step that is under way then.

    Steps are counted from each series' own ``start`` at the ``granularity``
    its model was trained with.  Points of unknown series keep their time.
    """
    starts = models.select(*keys, F.col("start").alias("_start"), F.col("granularity").alias("_granularity"))
    start, granularity = F.col("_start"), F.col("_granularity")
    number = steps.step_number(F.col("date_col"), start, granularity)
    return (points.join(starts, list(keys), "left")
            .withColumn("date_col", F.coalesce(steps.step_start(start, number, granularity), F.col("date_col")))
            .drop("_start", "_granularity"))


def stored_models(store: Store, alerts: AlertSet) -> dict[str, tuple[str, str]]:
    """alert_name -> (model_name, version) of the newest matching stored model,
    for all runnable alerts in one small join."""
    cat = store.catalog().where(F.col("version").isNotNull())
    pairs = (alerts.runnable_frame().select("alert_name", F.col("settings").alias("current"))
             .join(cat.select("model_name", "version", "created_at",
                              parse_settings(F.col("settings")).alias("stored")),
                   settings_match(F.col("current"), F.col("stored")))
             .groupBy("alert_name")
             .agg(F.max(F.struct("created_at", "model_name", "version")).alias("m"))
             .select("alert_name", "m.model_name", "m.version").collect())
    return {r.alert_name: (r.model_name, r.version) for r in pairs}


def current_points(alerts: AlertSet, store: Store, chosen: list, models: dict[str, tuple[str, str]]) -> DataFrame:
    """The scored current points of alerts that share a source (lazy); NULL scores where no stored band covers them."""
    fits, bands = store.fits_of_alerts({a.alert_name: models[a.alert_name] for a in chosen if a.alert_name in models})
    rows = series.rows_of_alerts(alerts.catalog.source(chosen[0].source_table), chosen, with_source=True)
    return score_points(step_points(on_model_steps(rows, fits, SERIES), SERIES), bands, chosen)


def alert_updates(alerts: AlertSet, store: Store, chosen: list, models: dict[str, tuple[str, str]]) -> DataFrame:
    """``current_points``, classified and explained."""
    for alert in chosen:
        if alert.alert_name not in models:
            raise LookupError(f"no stored model for settings of {alert.alert!r}")
    return scoring_ops.classify_alerts(current_points(alerts, store, chosen, models), chosen).select(*RESULT_COLUMNS)


def update_anomalies(spark: SparkSession, base: str, store: Store, run_at,
                     alert_names: list[str] | None = None) -> DataFrame:
    """Score all runnable alerts (or the named ones); returns per-alert outcomes."""
    shared_root(spark)
    at = _ts(run_at)
    alerts = AlertSet(spark, base)
    chosen = [a for a in alerts.runnable
              if alert_names is None or a.alert_name in alert_names]

    models = stored_models(store, alerts)

    store.log_events([("INFO", a.alert_name, {"query": a.settings_json}) for a in chosen], UPDATE_OP, at)

    def score(together: list) -> list[tuple]:
        """Per alert: name, title, outcome, scored and unscored points, message."""
        try:
            points = alert_updates(alerts, store, together, models).transform(stored, "scored")
            keys = points.groupBy(*RESULT_KEY).agg(F.count("is_anomaly").alias("scored"), F.count(F.lit(1)).alias("all"))
            sizes = {r.alert_name: r for r in keys.groupBy("alert_name").agg(
                F.sum("scored").alias("scored"), F.sum(F.col("all") - F.col("scored")).alias("unscored"),
                F.count_if(F.col("scored") > 1).alias("conflicts")).collect()}
            conflicts = sum(r.conflicts for r in sizes.values())
            if conflicts:
                raise ValueError(f"{conflicts} keys have several scored rows")
            store.write_results(points.where(F.col("is_anomaly").isNotNull()), *[a.alert_name for a in together])
            return [(a.alert_name, a.alert, "INFO", sizes[a.alert_name].scored if a.alert_name in sizes else 0,
                     sizes[a.alert_name].unscored if a.alert_name in sizes else 0, None) for a in together]
        except Exception as err:
            if len(together) > 1:
                return [outcome for alert in together for outcome in score([alert])]
            alert, msg = together[0], f"{type(err).__name__}: {err}"
            store.log_event("ERROR", alert.alert_name, UPDATE_OP,
                            {"message": msg, "query": alert.settings_json}, at)
            return [(alert.alert_name, alert.alert, "ERROR", 0, 0, msg)]

    # Alerts without a model fail alone; sources are independent plans, and a few run at once.
    groups = [*by_source([a for a in chosen if a.alert_name in models]).values(),
              *[[a] for a in chosen if a.alert_name not in models]]
    with ThreadPoolExecutor(max_workers=PARALLEL_SOURCES) as pool:
        outcomes = [outcome for part in pool.map(score, groups) for outcome in part]
    # Points no stored band covers are counted in the log, so an
    # expired or missing model does not go unnoticed.
    settings = {a.alert_name: a.settings_json for a in chosen}
    counts = [("INFO", name, {"query": settings[name], "scored": scored, "unscored": unscored})
              for name, _, outcome, scored, unscored, _ in outcomes if outcome == "INFO"]
    rejected = [("ERROR", alert.alert_name or "", {"message": f"alert rejected: {reason}", "query": alert.settings_json})
                for alert, reason in alerts.rejected]
    store.log_events(counts + rejected, UPDATE_OP, at)
    return spark.createDataFrame(
        [(name, title, outcome, scored, msg) for name, title, outcome, scored, _, msg in outcomes],
        "alert_name string, alert string, outcome string, points bigint, message string")


def unscored_points(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """Per runnable alert: current points and how many no stored band covers."""
    alerts = AlertSet(spark, base)
    models = stored_models(store, alerts)
    named = spark.createDataFrame([(a.alert_name, a.alert, models.get(a.alert_name, (None, None))[0]) for a in alerts.runnable],
                                  "alert_name string, alert string, model_name string")
    parts = [current_points(alerts, store, users, models).groupBy("alert_name")
             .agg(F.count(F.lit(1)).alias("points"), F.count_if(F.col("is_anomaly").isNull()).alias("unscored"))
             for users in by_source(alerts.runnable).values()]
    empty = spark.createDataFrame([], "alert_name string, points bigint, unscored bigint")
    return (named.join(reduce(DataFrame.unionByName, parts, empty), "alert_name", "left")
            .fillna(0, ["points", "unscored"]))
