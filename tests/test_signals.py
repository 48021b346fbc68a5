"""Level shifts against every possible split, and stored summaries against exact answers."""

from __future__ import annotations

import bisect
import datetime
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.operators import nearby
from beatwise.operators import revisions as rev
from beatwise.operators.level_shifts import segment_starts
from beatwise.plans import exploration, summaries
from beatwise.plans.inputs import revisions

SCALES = ["odd", "sf0.001"]


def plain_starts(values: list[float], least: int) -> list[int]:
    """The cheapest split, found by trying all of them."""
    n = len(values)
    penalty = math.log(n) * float(np.mean(np.diff(values) ** 2))

    def splits(first: int):
        yield [first]
        for stop in range(first + least, n - least + 1):
            for rest in splits(stop):
                yield [first, *rest]

    def cost(starts: list[int]) -> float:
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(float(np.var(p)) * len(p) for p in parts) + penalty * (len(starts) - 1)

    found = [(cost(s), len(s), s) for s in splits(0)]
    best = min(found)[0]
    return min((size, starts) for c, size, starts in found if c <= best + 1e-6)[1]


@pytest.mark.parametrize("seed", range(12))
def test_segments_equal_the_best_of_all_splits(seed):
    draw = random.Random(seed)
    levels = [draw.choice([0, 0, 4, 9]) for _ in range(4)]
    values = [float(levels[i // 5] + draw.randrange(3)) for i in range(20)]
    assert segment_starts(np.array(values), 3) == plain_starts(values, 3)
    assert segment_starts(np.zeros(20), 3) == [0] and segment_starts(np.arange(3.0), 3) == [0]


@pytest.mark.parametrize("scale", SCALES)
def test_level_shifts_cover_every_month_once(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    panel = exploration.change_panel(spark, folder).toPandas().sort_values("month_date")
    shifts = exploration.precinct_level_shifts(spark, folder).toPandas().sort_values("month_date")
    assert set(shifts["precinct"]) == set(panel["precinct"]) and shifts["months"].min() >= 12
    for precinct, series in panel.groupby("precinct"):
        own, at, before = shifts[shifts["precinct"] == precinct], 0, None
        adjusted = (series["shootings"] - series.groupby("month_number")["shootings"].transform("mean")).to_numpy()
        for row in own.itertuples():
            part = series.iloc[at : at + row.months]
            assert part["month_date"].iloc[0] == row.month_date and row.mean_shootings == pytest.approx(part["shootings"].mean())
            level = adjusted[at : at + row.months].mean()
            assert math.isnan(row.level_change) if before is None else row.level_change == pytest.approx(level - before)
            at, before = at + row.months, level
        assert at == len(series)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_percentiles_of_any_period_are_close_to_exact(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = rev.distinct_revisions(revisions(spark, folder)).select(F.trunc("received_at", "month").alias("m"), rev.delay_hours().alias("h")).collect()
    found = summaries.delay_percentiles_by_period(spark, folder).collect()
    months = sorted({r.m for r in rows})
    assert {r.percentile for r in found} == {50, 90, 99} and max(r.last_month for r in found) == months[-1]
    for r in found:
        last = r.last_month.year * 12 + r.last_month.month
        hours = sorted(x.h for x in rows if last - 12 < x.m.year * 12 + x.m.month <= last)
        low, high = bisect.bisect_left(hours, r.value) + 1, bisect.bisect_right(hours, r.value)
        wanted, slack = r.percentile / 100 * len(hours), 1 + 0.01 * len(hours)
        assert r.revisions == len(hours) and low - slack <= wanted <= high + slack and low <= high


def test_sketches_of_many_delays_stay_within_one_percent(spark):
    rows = spark.range(300_000).select(F.expr("timestamp_seconds(1700000000 + (id % 12) * 2600000)").alias("received_at"), F.col("id").alias("revision_id"))
    rows = rows.withColumn("recorded_at", F.expr("received_at - make_interval(0, 0, 0, 0, hash(id) % 1000 + 1000)".replace("hash(id)", "abs(hash(revision_id))")))
    made = summaries.delay_summaries(rows)
    periods = made.agg(F.min("month_date").alias("first_month"), F.max("month_date").alias("last_month"))
    values = sorted(r.h for r in rows.select(rev.delay_hours().alias("h")).collect())
    for r in summaries.delays_of_periods(made, periods, [50, 90, 99]).collect():
        assert abs(bisect.bisect_right(values, r.value) / len(values) - r.percentile / 100) < 0.01
    assert max(len(r.delays) for r in made.collect()) < 200_000


@pytest.mark.parametrize("scale", SCALES)
def test_source_overlap_is_close_to_exact(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    keys = {name: {r[0] for r in rows.collect()} for name, rows in summaries.incident_sources(spark, folder).items()}
    found = summaries.source_overlap(spark, folder).collect()
    assert {(r.source_a, r.source_b) for r in found} == {(a, b) for i, a in enumerate(keys) for b in list(keys)[i + 1 :]}
    for r in found:
        a, b = keys[r.source_a], keys[r.source_b]
        error = 0.02 * len(a | b)
        assert abs(r.incidents_a - len(a)) <= error and abs(r.incidents_b - len(b)) <= error and abs(r.shared - len(a & b)) <= error


def test_overlap_of_large_and_empty_sources(spark):
    sources = {"a": spark.range(600_000), "b": spark.range(500_000, 900_000), "none": spark.range(0)}
    made = summaries.key_summaries({k: v.select(F.col("id").alias("incident_key")) for k, v in sources.items()})
    found = {(r.source_a, r.source_b): (r.incidents_a, r.incidents_b, r.shared) for r in summaries.overlaps(made).collect()}
    assert found["a", "b"] == pytest.approx((600_000, 400_000, 100_000), abs=18_000)
    assert found["a", "none"][1:] == (0, 0) and found["b", "none"][1:] == (0, 0)


def test_earlier_points_are_copied_only_where_they_reach(spark):
    """Each point has about eight copies at most, and the points that may follow it lie in one of them."""
    draw = random.Random(3)
    points = [(datetime.date(2020, 1, 1) + datetime.timedelta(draw.randrange(60)), draw.uniform(-5000, 5000), draw.uniform(-5000, 5000)) for _ in range(300)]
    frame = spark.createDataFrame(points, "occur_date date, x_coord_cd double, y_coord_cd double")
    cells: dict[tuple, set] = {}
    for r in nearby.in_reach(frame, 1000.0, 14).collect():
        cells.setdefault((r.occur_date, r.x_coord_cd, r.y_coord_cd), set()).add((r.cell_x, r.cell_y, r.period))
    assert sum(map(len, cells.values())) < 8.1 * len(cells)
    for day, x, y in points:
        own = x // 2000, y // 2000, (day - datetime.date(1970, 1, 1)).days // 14
        for (before, *place), copies in cells.items():
            if 1 <= (day - before).days <= 14 and math.dist(place, (x, y)) <= 1000:
                assert own in copies
