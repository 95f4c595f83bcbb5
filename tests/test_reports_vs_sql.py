"""Every report with a SQL statement beside it matches it on the sf0.01 tables."""

import pytest

from vigil.plans import ar1_reports, config_reports, result_reports, sampling_reports, series_reports, source_reports, training_reports
from vigil.plans.oracles import available, load_sql

from tests.compare import assert_same, duck

MODULES = [config_reports, source_reports, series_reports, result_reports, ar1_reports, sampling_reports, training_reports]


def report(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in available() if report(n) is not None]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf001, name):
    got = report(name)(spark, sf001)
    want = duck(sf001, load_sql(name))
    assert_same(got, want)
