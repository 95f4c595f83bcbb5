"""Canonical keyed series: any source table as (time, metric, key, population).

An alert names its time column, metric, key columns and an optional
population column.  ``canonicalize`` prepends four typed columns to the
source rows without aggregating them; the trailing window is anchored on the
whole source's latest time (a scalar subquery, evaluated once on the
cluster), the population floor works per row, and the training set withholds
the latest backfill days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.parsing import as_double, as_timestamp

CANONICAL = ["date_col", "metric", "group_cols", "population"]


def _type_of(df: DataFrame, expr: str) -> str:
    return df.select(F.expr(expr).alias("x")).schema["x"].dataType.simpleString()


def canonicalize(df: DataFrame, date: str, metric: str, groups: list[str],
                 population: str | None = None) -> DataFrame:
    """Prepend ``date_col, metric, group_cols, population`` to the rows.

    ``date`` and ``population`` are SQL expressions over the source;
    unreadable values become NULL.  ``group_cols`` joins the non-NULL key
    values as text by '.', or '' when all are NULL.  Source columns with a
    canonical name are replaced.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in CANONICAL]
    return df.select(*_canonical_columns(df, date, metric, groups, population), *rest)


def _canonical_columns(df: DataFrame, date: str, metric: str, groups: list[str],
                       population: str | None) -> list[Column]:
    keys = F.concat_ws(".", *[F.col(g).cast("string") for g in groups]) if groups else F.lit("")
    pop = (as_double(F.expr(population), _type_of(df, population))
           if population else F.lit(None).cast("double"))
    return [as_timestamp(F.expr(date), _type_of(df, date)).alias("date_col"),
            as_double(F.col(metric), _type_of(df, metric)).alias("metric"),
            keys.alias("group_cols"), pop.alias("population")]


def rows_of_alerts(source: DataFrame, alerts: list, apply_population: bool = True,
                   whole_history: bool = False, with_loads: bool = False, with_source: bool = False,
                   spans: dict[str, tuple] | None = None) -> DataFrame:
    """Canonical rows of all ``alerts`` of one source, with their ``alert_name`` and ``granularity``.

    The source is read once, and once more for its latest times (these columns
    only), however many alerts it has: each row is repeated for every alert
    that wants it, and each value is read from its text once for all alerts.
    ``whole_history`` leaves out the trailing windows.  ``spans`` keeps only the
    rows from the first to before the second time given for their alert's name,
    and none of alerts it does not name.
    ``with_loads`` adds ``tracked``, whether the source has a ``loaded_at``, and
    that time.  ``with_source`` adds the source's columns instead of the
    ``granularity``; those named like a column of these rows are left out.
    """
    rest = [F.col(f"`{c}`") for c in source.columns if c.lower() not in [*CANONICAL, "alert_name"]]
    loads = []
    if with_loads:
        tracked = "loaded_at" in source.columns
        loads = [F.lit(tracked).alias("tracked"),
                 (F.col("loaded_at") if tracked else F.lit(None)).cast("timestamp_ntz").alias("loaded_at")]
    read: dict[tuple, Column] = {}
    settings = []
    for a in alerts:
        groups = list(a.grouping_columns or [])
        settings.append([("date", a.date_column), ("metric", a.metric), ("key", *groups), ("population", a.population_col)])
        read.update(zip(settings[-1], _canonical_columns(source, a.date_column, a.metric, groups, a.population_col)))
    names = {value: f"_value{i}" for i, value in enumerate(read)}
    source = source.withColumns({names[value]: column for value, column in read.items()})
    columns = [[F.col(names[value]) for value in values] for values in settings]
    if not whole_history:
        latest = source.select(F.struct(*[F.max(c[0]).alias(f"a{i}") for i, c in enumerate(columns)])).scalar()
        source = source.withColumn("_latest", latest)
    wanted = []
    for i, (alert, (date, _, _, population)) in enumerate(zip(alerts, columns)):
        keep = date.isNotNull()
        if not whole_history:
            keep = date > F.col("_latest")[f"a{i}"] - F.make_dt_interval(F.lit(int(alert.train_window_days)))
        if spans is not None:
            first, after = (F.lit(t and str(t)).cast("timestamp_ntz") for t in spans.get(alert.alert_name, (None, None)))
            keep = keep & (date >= first) & (date < after)
        if apply_population and alert.population_col is not None and alert.min_population is not None:
            keep = keep & (population >= F.lit(float(alert.min_population)))
        wanted.append(keep)
    if len(alerts) == 1:
        # A plain filter reaches into a source that is a query, which then groups only the window's rows.
        source, wanted = source.where(wanted[0]), [F.lit(True)]
    # Rows are repeated by the alerts' numbers alone, as Spark compiles no expression that it explodes.
    number = F.col("_alert")
    source = source.withColumn("_wanted", F.array(*wanted)).withColumn(
        "_alert", F.explode(F.array(*map(F.lit, range(len(alerts)))))).where(F.col("_wanted")[number])

    def each(values) -> Column:
        return F.array(*[F.lit(value) for value in values])[number].cast("string")

    canonical = [_of_number(number, [names[values[i]] for values in settings]).alias(name)
                 for i, name in enumerate(CANONICAL)]
    own = rest if with_source else [each(a.granularity for a in alerts).alias("granularity"), *loads]
    return source.select(each(a.alert_name for a in alerts).alias("alert_name"), *canonical, *own)


def _of_number(number: Column, names: list[str]) -> Column:
    """The column whose name stands at place ``number`` of ``names``."""
    users: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        users.setdefault(name, []).append(i)
    return F.coalesce(*[F.when(number.isin(numbers), F.col(name)) for name, numbers in users.items()])


def of_alert(alerts: list, value) -> Column:
    """``value(alert)`` of each row's alert, by its ``alert_name``."""
    return F.create_map(*[F.lit(x) for a in alerts for x in (a.alert_name, value(a))])[F.col("alert_name")]


def trailing_window(series: DataFrame, days: int | None) -> DataFrame:
    """Rows newer than the whole table's latest time minus ``days`` (strict)."""
    if days is None:
        return series.where(F.lit(False))
    latest = series.select(F.max("date_col")).scalar()
    cutoff = latest - F.make_dt_interval(F.lit(int(days)))
    return series.where(F.col("date_col") > cutoff)


def population_filter(series: DataFrame, population: str | None,
                      min_population: int | None) -> DataFrame:
    """Keep ``population >= min_population`` when both are set."""
    if population is None or min_population is None:
        return series
    kept = series.where(F.col("population") >= F.lit(float(min_population)))
    # For a plain integral source column the same condition on the column
    # itself reaches the Parquet scan as a pushed filter.
    if population in series.columns and dict(series.dtypes)[population] in ("bigint", "int",
                                                                            "smallint", "tinyint"):
        kept = kept.where(F.col(population) >= F.lit(int(min_population)))
    return kept


def training_set(series: DataFrame, backfill_days: int | None, as_of) -> DataFrame:
    """``(date_col, metric, group_cols)`` strictly before as_of - backfill."""
    cut = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(int(backfill_days or 0)))
    return series.where(F.col("date_col") < cut).select("date_col", "metric", "group_cols")


def alert_series(source: DataFrame, alert, apply_population: bool = True) -> DataFrame:
    """The windowed, population-filtered canonical rows of one alert."""
    series = canonicalize(source, alert.date_column, alert.metric,
                          list(alert.grouping_columns or []), alert.population_col)
    series = trailing_window(series, alert.train_window_days)
    if apply_population:
        series = population_filter(series, alert.population_col, alert.min_population)
    return series


def finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
