"""Training jobs: create, refit stale and prune models.

The models of all alerts of one source are trained together: the source is
read once, windowed, filtered and cut for each alert, put on its grid and every
series is fitted in parallel (``applyInArrow``).  The fits are written to the
store before the catalog rows and the INFO log entries, so a stop in between
leaves the models unregistered and the next run trains them again.  If a
training fails, its alerts are trained one by one, so that only those that fail
are logged with their message and go without a model.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.jobs.store import Store
from vigil.operators import arima, grid, holidays, series, steps, upkeep
from vigil.session import materialize, shared_root, stored
from vigil.sources.alerts import AlertSet, by_source
from vigil.sources.tables import read_table, table_exists

TRAIN_OP = "model_train"
DEFAULT_INTERVAL_DAYS = 365
PARALLEL_FITS = 4
OUTCOME_SCHEMA = T.StructType([
    T.StructField("alert_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def _ts(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))


def horizon_steps(alert) -> int:
    """Forecast steps: backfill plus two retrain intervals, and two more."""
    days = (alert.backfill_days or 0) + 2 * (alert.retrain_interval_days or DEFAULT_INTERVAL_DAYS)
    if alert.granularity in steps.MONTHS:
        return int(math.ceil(days / (30.0 * steps.MONTHS[alert.granularity]))) + 2
    # A frequency that is still to be detected counts as daily here.
    length = steps.MICROS.get(alert.granularity, steps.MICROS["DAILY"])
    return int(math.ceil(days * steps.MICROS["DAILY"] / length)) + 2


def at_frequencies(rows: DataFrame, chosen: list) -> list:
    """The alerts with their declared granularity, or the one detected from their canonical rows."""
    for alert in chosen:
        if alert.granularity not in (steps.AUTO, *steps.MICROS, *steps.MONTHS):
            raise ValueError(f"unknown granularity {alert.granularity!r}")
    automatic = [a.alert_name for a in chosen if a.granularity == steps.AUTO]
    if not automatic:
        return chosen
    found = {r.alert_name: r.detected
             for r in steps.typical_gaps(rows.where(F.col("alert_name").isin(automatic))).collect()}
    return [replace(a, granularity=found.get(a.alert_name, "DAILY")) if a.granularity == steps.AUTO else a
            for a in chosen]


def holiday_calendar(alerts: AlertSet):
    """The folder's regional holiday calendar, or None when it has none."""
    if not table_exists(alerts.spark, alerts.base, "holiday_calendar"):
        return None
    return read_table(alerts.spark, alerts.base, "holiday_calendar")


def _model() -> Column:
    """The model of a series: while models are trained together, series are named '<model>:<series key>'."""
    return F.substring_index("group_cols", ":", 1)


def regional_effects(points: DataFrame, calendar: DataFrame, chosen: list) -> DataFrame | None:
    """Holiday effects per series and day of the alerts with steps of a day or less; None without such alerts.

    Series are named as in ``_model``.
    """
    regions: dict[str, list[str]] = {}
    for alert in chosen:
        if alert.granularity in holidays.DAY_LEVEL:
            regions.setdefault(alert.region, []).append(alert.model_name)
    parts = [holidays.day_effects(holidays.holiday_effects(points.where(_model().isin(names)), calendar, region),
                                  calendar, region) for region, names in regions.items()]
    return reduce(DataFrame.unionByName, parts) if parts else None


def train_together(alerts: AlertSet, store: Store, chosen: list, as_of) -> tuple[str, dict[str, int]]:
    """Fit and store the models of alerts that share a source; returns their version and each model's series count."""
    shared_root(alerts.spark)
    rows = series.rows_of_alerts(alerts.catalog.source(chosen[0].source_table), chosen)
    chosen = at_frequencies(rows, chosen)
    withheld = F.make_dt_interval(series.of_alert(chosen, lambda a: int(a.backfill_days or 0)))
    train = rows.where(F.col("date_col") < F.lit(_ts(as_of)).cast("timestamp_ntz") - withheld).select(
        "date_col", "metric", series.of_alert(chosen, lambda a: a.granularity).alias("granularity"),
        F.concat_ws(":", series.of_alert(chosen, lambda a: a.model_name), "group_cols").alias("group_cols"))
    points = steps.step_means(train, "group_cols").transform(stored, "points")
    # Dealt by series into all partitions, which Spark doesn't merge: points are small, but their fits take long.
    parts = int(alerts.spark.conf.get("spark.sql.shuffle.partitions"))
    on_grid = grid.fill_steps(points.repartition(parts, "group_cols"))
    calendar, effects = holiday_calendar(alerts), None
    if calendar is not None:
        # Holiday effects seen at least twice are removed before fitting and
        # added back to the bands, so a recurring holiday is not an anomaly.
        effects = regional_effects(points, calendar, chosen)
    if effects is not None:
        effects = effects.transform(stored, "effects")
        on_grid = holidays.remove_effects(on_grid, effects)
    horizon = F.coalesce(*[F.when(_model() == a.model_name, horizon_steps(a)) for a in chosen])
    # Stored once in the shared folder, so the fit runs once for both tables.
    fitted = arima.fit_and_band(on_grid, F.col("granularity"), horizon).transform(stored, "fits")
    models, bands = arima.split_fit(fitted)
    if effects is not None:
        bands = holidays.restore_effects(bands, effects)
    own_key = {"model_name": _model(), "group_cols": F.expr("substring(group_cols, instr(group_cols, ':') + 1)")}
    models = models.withColumns(own_key)
    version = store.write_fits(models, bands.withColumns(own_key))
    return version, {r.model_name: r["count"] for r in models.groupBy("model_name").count().collect()}


def create_models(spark: SparkSession, base: str, store: Store, only_alert: str | None = None,
                  force: bool = False, as_of=None, alert_names: list[str] | None = None) -> DataFrame:
    """Train the model of one alert (by display name or hash) or of all runnable alerts.

    Existing models are skipped unless ``force``.  Alerts sharing settings
    share one training.  Returns one outcome row per alert handled.
    """
    at = _ts(as_of) if as_of else dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None)
    alerts = AlertSet(spark, base)
    chosen = [a for a in alerts.runnable
              if (only_alert is None or only_alert in (a.alert, a.alert_name))
              and (alert_names is None or a.alert_name in alert_names)]
    existing = {r.model_name for r in store.catalog().where(F.col("version").isNotNull())
                .select("model_name").collect()}
    todo: dict[str, object] = {}
    for alert in chosen:
        if alert.model_name in existing and not force:
            continue
        todo.setdefault(alert.model_name, alert)

    def train(together: list) -> dict[str, str]:
        try:
            version, counts = train_together(alerts, store, together, at)
            store.register_models([(a.model_name, a.settings_json, counts.get(a.model_name, 0), horizon_steps(a))
                                   for a in together], version, at)
            severity, extra = "INFO", {}
        except Exception as err:
            if len(together) > 1:
                return {name: done for alert in together for name, done in train([alert]).items()}
            severity, extra = "ERROR", {"message": f"{type(err).__name__}: {err}"}
        names = {a.model_name for a in together}
        # Logged at once: after a stop, finished models do not count as stale.
        store.log_events([(severity, user.alert_name, {"model_name": user.model_name, "query": user.settings_json, **extra})
                          for user in chosen if user.model_name in names], TRAIN_OP, at)
        return dict.fromkeys(names, severity)

    # Sources are independent Spark jobs; a few run at once so small fits
    # do not leave the cluster idle between jobs.
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        done = {name: severity for part in pool.map(train, by_source(list(todo.values())).values())
                for name, severity in part.items()}
    outcomes = []
    for alert in chosen:
        if alert.model_name not in done:
            continue
        outcomes.append((alert.alert_name, alert.model_name, done[alert.model_name]))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def stale(spark: SparkSession, base: str, store: Store, as_of) -> DataFrame:
    """Runnable alerts whose model was never trained successfully or is older
    than the alert's retrain interval, by the operation log.

    Catalog entries without stored bands are trained by ``create_models``.
    """
    alert_set = AlertSet(spark, base)
    alerts = alert_set.runnable_frame()
    catalog = store.catalog()
    by_log = upkeep.stale_alerts(alerts, catalog, store.log(), _ts(as_of))
    # The retrain interval is not part of the model fingerprint, so a model
    # stored with a shorter forecast horizon than the alert now needs (its
    # interval grew) is refitted too.
    needed = spark.createDataFrame([(a.alert_name, horizon_steps(a)) for a in alert_set.runnable],
                                   "alert_name string, needed bigint")
    short = (upkeep.matching_models(alerts, catalog)
             .join(catalog.select("model_name", "horizon"), "model_name")
             .join(needed, "alert_name")
             .groupBy("alert_name", "alert").agg(F.max("horizon").alias("horizon"),
                                                 F.max("needed").alias("needed"))
             .where(F.col("horizon").isNotNull() & (F.col("horizon") < F.col("needed")))
             .select("alert_name"))
    extra = (alerts.join(short, "alert_name", "left_semi").join(by_log, "alert_name", "left_anti")
             .select("alert_name", "alert", F.lit(None).cast("timestamp_ntz").alias("last_trained")))
    return by_log.unionByName(extra)


def retrain_stale_models(spark: SparkSession, base: str, store: Store, as_of) -> DataFrame:
    """Refit every stale alert (one training per distinct settings)."""
    names = [r.alert_name for r in stale(spark, base, store, as_of).select("alert_name").collect()]
    if not names:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return create_models(spark, base, store, force=True, as_of=as_of, alert_names=names)


def prune_models(spark: SparkSession, base: str, store: Store, as_of=None) -> DataFrame:
    """Drop stored models whose settings no current scored alert uses."""
    at = _ts(as_of) if as_of else dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None)
    alerts = AlertSet(spark, base).scored_frame()
    unused = upkeep.unused_models(store.catalog(), alerts).transform(materialize)
    store.drop_models(unused, at)
    return unused
