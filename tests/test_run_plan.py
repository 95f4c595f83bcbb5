"""The plan of a night from a sheet in CSV.  The sheet is made up for the test."""

import csv
import datetime as dt

from vigil.plans import run_plan
from vigil.session import fresh_folder
from vigil.sources.config import read_alert_sheet


def test_plan_from_a_csv_sheet(spark, sf001, tmp_path):
    good = {"type": "arima", "table": "shop_daily", "ml_columns": "visits", "date_column": "day", "train_window_days": "30"}
    names = [' "Quoted", with comma ', "two\nlines\r\nhere", "Ünïcode  "]
    rows = [good | {"alert": names[0]}, good | {"alert": names[1], "table": "gone"}, good | {"alert": names[2], "type": "arima "},
            good | {"alert": ""}, good | {"alert": "same"}, good | {"alert": "same"}, {"alert": "untyped"}, {"alert": "untyped"}]
    columns = ["alert", "train_window_days", "type", "note", "date_column", "ml_columns", "table"]
    with open(tmp_path / "sheet.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    sheet = read_alert_sheet(spark, str(tmp_path / "sheet.csv"), "csv").collect()
    assert [r.alert for r in sheet] == [*names, None, "same", "same", "untyped", "untyped"]
    assert all(r.region is None for r in sheet) and sheet[0].train_window_days == 30
    plan = run_plan.nightly_run_plan(spark, sf001, str(tmp_path / "sheet.csv")).collect()
    assert sorted(map(tuple, plan), key=str) == sorted([
        (names[0], "train", None), (names[1], "reject", "unknown_table"), (names[2], "ignore", None),
        (None, "reject", "missing_name"), ("same", "reject", "duplicate_name"), ("same", "reject", "duplicate_name"),
        ("untyped", "ignore", None), ("untyped", "ignore", None)], key=str)
