"""Physical plans: no Python workers, no cartesian products, and a co-located join that does
not move rows."""

import pytest

from tunelake.plans import activity, ssb, star, text, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [star.top_songs, star.fact_lookup_first, activity.level_changes, weblog.weblog_typed, text.top_proper_nouns],
    ids=lambda f: f.__name__,
)
def test_no_python_worker_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_colocated_join_has_no_exchange_below_the_join(spark, sf001):
    df = ssb.star_join_colocated(spark, sf001)
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    start = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    subtree = []
    for line in lines[start + 1 :]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        subtree.append(line)
    assert subtree and not any("Exchange" in line for line in subtree)


def test_filters_reach_the_scan(spark, sf001):
    df = ssb.ssb_discount_revenue(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(lo_discount), IsNotNull(lo_quantity)" in plan
