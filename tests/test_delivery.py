"""Delivery reports against their SQL, day-by-day counts and exact ranks."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boardlens.operators import service_levels, working_days
from boardlens.plans import delivery
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (delivery.delay_subtotals, delivery.DELAY_SUBTOTALS_SQL),
    (delivery.working_day_times, delivery.WORKING_DAY_TIMES_SQL),
    (delivery.completion_curve, delivery.COMPLETION_CURVE_SQL),
    (delivery.parallel_work_report, delivery.PARALLEL_WORK_SQL)],
    ids=["subtotals", "working days", "completion", "parallel work"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), sql, base)


def test_subtotals_add_up(spark, small_dir):
    levels = delivery.delay_subtotals(spark, small_dir).groupBy("level").agg(
        F.sum("finished_tasks").alias("n"), F.sum("late_tasks").alias("late")).collect()
    assert len(levels) == 8 and len({(r.n, r.late) for r in levels}) == 1


@pytest.mark.parametrize("holidays", [None, [], [dt.date(2024, 2, 29)] * 2 + [dt.date(2024, 3, 2)]])
def test_working_days_equal_counting(spark, holidays):
    rng, start = random.Random(2), dt.date(2023, 12, 20)
    pairs = [(start + dt.timedelta(rng.randrange(500)), start + dt.timedelta(rng.randrange(500)))
             for _ in range(200)] + [(start, start), (None, start), (start, dt.date(2060, 1, 1))]

    def free(day):
        off = (day.month, day.day) in working_days.YEARLY_HOLIDAYS if holidays is None else day in holidays
        return off or day.weekday() > 4

    def count(a, b):
        if a is None or b is None:
            return None
        low, high = sorted((a, b))
        n = sum(not free(low + dt.timedelta(i + 1)) for i in range((high - low).days))
        return n if a <= b else -n

    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a date, b date")
    got = {r.i: r.n for r in working_days.with_working_days(df, {"n": ("a", "b")}, holidays).collect()}
    assert got == {i: count(*p) for i, p in enumerate(pairs)}
    empty = working_days.with_working_days(df.limit(0), {"n": ("a", "b")})
    assert empty.count() == 0


def within_bound(values, found, q):
    """Whether some place of ``found`` among the sorted values is close enough to the percentile."""
    low, high, n = bisect_left(values, found) + 1, bisect_right(values, found), len(values)
    nearest = min(max(q * n, low), high)
    return low <= high and abs(nearest - q * n) <= 0.01 * n + 1


def test_service_levels(spark, mid_dir, tmp_path):
    path = str(tmp_path / "summaries")
    rows = {(r.project_id, r.month): r for r in delivery.service_level_trend(spark, mid_dir, path).collect()}
    done = defaultdict(list)
    for r in delivery.completed_as_stored(spark, mid_dir).select(
            "project_id", F.to_date("finished_at").alias("day"), "cycle_days").collect():
        done[r.project_id].append((r.day, r.cycle_days))
    assert set(rows) == {(p, d.replace(day=1)) for p, own in done.items() for d, _ in own}
    for (project, month), r in rows.items():
        number = month.year * 12 + month.month
        values = sorted(v for d, v in done[project] if 0 <= number - d.year * 12 - d.month < 3)
        assert r.n_finished == len(values) and r.p50 <= r.p85 <= r.p95
        assert all(within_bound(values, r[name], q) for name, q in service_levels.LEVELS.items())
    whole = service_levels.merged_levels(spark.read.parquet(path), "project_id").collect()
    for r in whole:
        values = sorted(v for _, v in done[r.project_id])
        assert all(within_bound(values, r[name], q) for name, q in service_levels.LEVELS.items())
