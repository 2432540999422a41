"""Intersection jobs agree with their reference SQL."""

import pytest

from jamwatch.plans import intersection_jobs as ij
from jamwatch.plans.oracle import reference_sql
from tests.compare import assert_same_rows

CASES = [
    ("intersection_window_stats", ij.intersection_window_stats, ["intersectionId", "windowStart"]),
    ("intersection_warnings", ij.intersection_warnings, ["intersectionId", "windowStart"]),
]


@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, keys):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), reference_sql(name), base, keys)
