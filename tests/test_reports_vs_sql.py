"""Each report against its plain-SQL statement, run by DuckDB over the same tables.

Runs on the mid-size tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.frames import assert_same_rows
from yardline.plans import (browsing_reports, customer_reports, funnel_reports, ingest_jobs, inventory_reports,
                            maintenance_jobs, sales_reports, shipping_reports, stream_jobs)

MODULES = (customer_reports, sales_reports, funnel_reports, inventory_reports, shipping_reports, ingest_jobs,
           maintenance_jobs, stream_jobs, browsing_reports)


def _pairs():
    """Every job of the report modules that has a ``NAME_SQL`` statement beside it."""
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    out[name[:-4].lower()] = (job, value)
    return out


CASES = _pairs()


@pytest.mark.parametrize("folder_fixture", ["sf_mid", "sf_odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    expected = expected[list(actual.columns)] if set(expected.columns) == set(actual.columns) else expected
    assert_same_rows(actual, expected)
