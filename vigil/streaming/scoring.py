"""Streaming scoring: score shop figures against stored forecasts as they load.

A micro-batch of new rows tells which steps of which series have changed, for
every runnable alert that reads their table: days, or whole weeks or months.
Of these steps, those that a stored band covers are scored.  All rows the table
now holds for them are read again, once for all alerts, so a point is the same
however its rows were dealt to batches; rows outside the alert's first and last
such step are left out before they are put on steps.  The
points are joined to the alerts' stored bands, classified and upserted into the
results table.  Points outside the stored horizon stay unscored until the next
training.  If the alerts can't be scored together, each is scored alone; if one
fails, the batch fails and comes again, so no point is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.jobs.scoring import SERIES, UPDATE_OP, on_model_steps, score_points, step_points, stored_models
from vigil.jobs.store import RESULT_COLUMNS, RESULT_KEY, Store
from vigil.operators import series, steps
from vigil.operators.scoring import classify_alerts
from vigil.sources.alerts import AlertSet
from vigil.session import materialize


def step_spans(touched: DataFrame, fits: DataFrame) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """Per alert, when the first of the ``touched`` steps of its series begins and the last one ends."""
    start, granularity = F.col("start"), F.col("granularity")
    number = steps.step_number(F.col("date_col"), start, granularity)
    ends = touched.join(fits.select(*SERIES, "start", "granularity"), [*SERIES]).groupBy("alert_name").agg(
        F.min("date_col").alias("first"), F.max(steps.step_start(start, number + 1, granularity)).alias("after"))
    return {r.alert_name: (r.first, r.after) for r in ends.collect()}


def score_new_points(spark: SparkSession, base: str, store: Store, loads_stream: DataFrame,
                     checkpoint: str, source_name: str = "shop_daily",
                     available_now: bool = True) -> StreamingQuery:
    """Start scoring ``loads_stream``, the new rows of the table ``source_name`` in ``base``.

    The table must hold the rows of a batch by the time the stream delivers them.
    """
    alerts = AlertSet(spark, base)
    readers = [a for a in alerts.runnable if (a.source_table or "").strip() == source_name]

    def score(batch: DataFrame, batch_id: int, at: dt.datetime, together: list, stored: dict) -> list[str]:
        """Score what a batch touches; returns the failures."""
        names = [a.alert_name for a in together]
        try:
            fits, bands = store.fits_of_alerts({name: stored[name] for name in names})

            def on_steps(rows: DataFrame, apply_population: bool, spans: dict | None = None) -> DataFrame:
                points = series.rows_of_alerts(rows, together, apply_population, whole_history=True, with_source=True,
                                               spans=spans)
                return on_model_steps(points, fits, SERIES)

            touched = (on_steps(batch, False).select(*SERIES, "date_col").distinct()
                       .join(bands, [*SERIES, "date_col"], "left_semi").transform(materialize))
            current = on_steps(alerts.catalog.source(source_name), True, step_spans(touched, fits))
            points = step_points(current.join(touched, [*SERIES, "date_col"], "left_semi"), SERIES)
            scored = score_points(points, bands, together).where(F.col("is_anomaly").isNotNull())
            rows = classify_alerts(scored, together).select(*RESULT_COLUMNS).transform(materialize)
            if rows.groupBy(*RESULT_KEY).count().where("count > 1").limit(1).count():
                raise ValueError("several scored rows for one key")
            store.write_results(rows, *names)
            return []
        except Exception as err:
            if len(together) > 1:
                return [failure for alert in together for failure in score(batch, batch_id, at, [alert], stored)]
            alert = together[0]
            store.log_event("ERROR", alert.alert_name, UPDATE_OP,
                            {"message": f"{type(err).__name__}: {err}",
                             "query": alert.settings_json, "batch": batch_id}, at)
            return [f"{alert.alert}: {err}"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        batch = batch.transform(materialize)
        # Looked up for each batch, so that a refit counts from the next one on.
        stored = stored_models(store, alerts)
        known = [a for a in readers if a.alert_name in stored]
        failed = score(batch, batch_id, at, known, stored) if known else []
        if failed:
            # The stream stops here and takes this batch up again when it is restarted.
            raise RuntimeError(f"batch {batch_id} is not fully scored: {'; '.join(failed)}")

    writer = loads_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
