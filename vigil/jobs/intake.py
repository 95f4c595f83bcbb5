"""Intake of shop reporting loads into typed and quarantined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.operators import shop_loads


def split_shop_loads(loads: DataFrame, target: str) -> tuple[str, str]:
    """Write readable rows to ``<target>/clean`` (typed day and revenue) and
    unreadable ones to ``<target>/quarantine`` with the reason; returns both
    paths.  Each write is one scan of the source with a cheap per-row parse.
    """
    clean_path, quarantine_path = f"{target}/clean", f"{target}/quarantine"
    shop_loads.clean(loads).write.mode("overwrite").parquet(clean_path)
    shop_loads.quarantine(loads).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path
