"""Placements, rank levels, selectivity, name links and skylines against plain Python on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from collegeflow.operators import skyline
from collegeflow.operators.outcomes import college_applicant_groups
from collegeflow.operators.placement import place_applicants
from collegeflow.operators.rank_levels import rank_level_shifts
from collegeflow.operators.selectivity import college_selectivity
from collegeflow.plans import outcome_jobs
from collegeflow.sources import versions
from collegeflow.sources.workspace import table_path
from tests.conftest import data_dir, duck


def _one_at_a_time(choices, seats):
    """Applicants ask in turn; a full college sends away the one it likes least."""
    held, next_choice, waiting = defaultdict(list), Counter(), list(choices)
    while waiting:
        who = waiting.pop()
        if next_choice[who] == len(choices[who]):
            continue
        _, college, score = choices[who][next_choice[who]]
        next_choice[who] += 1
        held[college].append((-score, who))
        held[college].sort()
        if len(held[college]) > seats[college]:
            waiting.append(held[college].pop()[1])
    return {who: college for college, group in held.items() for _, who in group}


def test_placement_equals_one_at_a_time(spark):
    """Applicants with tastes of their own, tied scores, and colleges without a seat."""
    rng = random.Random(8)
    seats = {c: rng.choice([0, 1, 2, 5, 9]) for c in range(12)}
    rows = []
    for who in range(150):
        score = rng.randrange(6)
        rows += [(who, c, score, rng.random()) for c in rng.sample(range(12), rng.randint(1, 5))]
    choices = defaultdict(list)
    for who, college, score, taste in sorted(rows, key=lambda r: r[3]):
        choices[who].append((taste, college, score))
    expected = _one_at_a_time(choices, seats)
    applications = spark.createDataFrame(rows, "applicant_id long, unit_id long, score int, preference double")
    got = place_applicants(applications, spark.createDataFrame(list(seats.items()), "unit_id long, seats long"))
    assert dict(map(tuple, got.collect())) == {who: expected.get(who) for who in choices}
    assert place_applicants(applications.limit(0), spark.createDataFrame([], "unit_id long, seats long")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seat_assignment_leaves_no_one_who_would_switch(spark, scale):
    placed = dict(map(tuple, outcome_jobs.seat_assignment_run(spark, data_dir(scale)).collect()))
    rows = duck(scale).sql(
        outcome_jobs.with_ctes(outcome_jobs.MATCHING_CTE)
        + """SELECT applicant_id, unit_id, reading + math + writing, max(coalesce(admitted, 0)),
        any_value((coalesce(-sat_reading_25, 1), coalesce(-sat_writing_25, 1), coalesce(-sat_math_25, 1), unit_id))
        FROM applicant_outcomes JOIN applicants USING (applicant_id) JOIN college_admissions USING (unit_id) GROUP BY ALL"""
    ).fetchall()
    assert set(placed) == {r[0] for r in rows}
    seats, taken, worst, taste = Counter(), Counter(c for c in placed.values() if c is not None), {}, {}
    for who, college, score, admitted, liked in rows:
        seats[college] += admitted
        taste[who, college] = liked
        if placed[who] == college:
            worst[college] = max(worst.get(college, (-9999, 0)), (-score, who))
    assert all(taken[c] <= seats[c] for c in taken)
    for who, college, score, _, liked in rows:
        if placed[who] is None or liked < taste[who, placed[who]]:
            assert taken[college] == seats[college] and (not seats[college] or (-score, who) > worst[college])
    left = versions.read_version(spark, f"{table_path(spark, 'seat_assignment')}/colleges")
    assert {r.unit_id: (r.seats, r.free_seats) for r in left.collect() if r.seats} == {c: (n, n - taken[c]) for c, n in seats.items() if n}


def _cheapest_split(ranks, price):
    logs, best = [math.log(r) for r in ranks], None
    for k in range(len(ranks)):
        for cuts in itertools.combinations(range(1, len(ranks)), k):
            runs = [logs[i:j] for i, j in zip((0, *cuts), (*cuts, len(ranks)))]
            cost = price * k + sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
            if best is None or cost < best[0] - 1e-9:
                best = cost, cuts
    return best[1]


def test_rank_levels_equal_exhaustive_search(spark):
    rng = random.Random(1)
    histories = {"planted": [100, 105, 98, 900, 950, 910], "tied": [1, 1, 1], "flat": [7] * 12, "one": [3], "dropped": [0, 5]}
    # Made-up tie: both shifts cost the same, and the earlier one counts.
    histories["even"] = [10, 10000, 10, 10000, 10]
    for i in range(60):
        histories[f"random{i}"] = [round(math.exp(rng.choice([2, 4, 6]) + rng.gauss(0, 0.6))) for _ in range(rng.randint(1, 9))]
    rows = [(name, 2010 + 2 * y, rank) for name, ranks in histories.items() for y, rank in enumerate(ranks)]
    got = defaultdict(list)
    for r in rank_level_shifts(spark.createDataFrame(rows, "institution string, year int, world_rank int")).orderBy("year").collect():
        got[r.institution].append(r)
    for name, ranks in histories.items():
        ranks = [r for r in ranks if r >= 1]
        assert tuple((r.year - 2010) // 2 for r in got[name]) == _cheapest_split(ranks, 1.0), name
    (shift,) = got["planted"]
    assert math.isclose(shift.level_before, (100 * 105 * 98) ** (1 / 3)) and math.isclose(shift.level_after, (900 * 950 * 910) ** (1 / 3))


def test_selectivity_is_the_best_fit(spark):
    """At the best fit, every college's misjudged comparisons balance its number; a planted order comes back."""
    rng = random.Random(6)
    rows = [(99999, 77, 1)]
    for who in range(1500):
        level = rng.gauss(0, 1.5)
        rows += [(who, c, int(level + rng.gauss(0, 0.5) > c - 3)) for c in rng.sample(range(7), 3)]
    rows += rows[:50] + [(5, 3, None), (6, 2, 0)]
    got = {r.unit_id: r for r in college_selectivity(spark.createDataFrame(rows, "applicant_id long, unit_id long, admitted int")).collect()}
    decided = {}
    for who, college, admitted in rows:
        if admitted is not None:
            decided[who, college] = max(admitted, decided.get((who, college), 0))
    by_applicant, stricter, total = defaultdict(list), Counter(), Counter()
    for (who, college), admitted in decided.items():
        by_applicant[who].append((college, admitted))
    s = {c: math.log(r.selectivity) for c, r in got.items()}
    slope = {c: -x for c, x in s.items()}
    for group in by_applicant.values():
        for (b, rejected), (a, admitted) in itertools.permutations(group, 2):
            if not rejected and admitted:
                stricter[b] += 1
                total.update((a, b))
                missed = 1 / (1 + math.exp(s[b] - s[a]))
                slope[b] += missed
                slope[a] -= missed
    assert {c: (r.comparisons, r.stricter) for c, r in got.items()} == {c: (total[c], stricter[c]) for c in total}
    assert max(map(abs, slope.values())) < 1e-4
    assert sorted(s, key=s.get) == list(range(7))
    assert college_selectivity(spark.createDataFrame(rows[:1], "applicant_id long, unit_id long, admitted int")).count() == 0


def name_links_words(name):
    return "".join(c if c.isascii() and c.isalnum() else " " for c in name).lower().split()


def test_skyline_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(skyline, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    points = [tuple(map(int, p)) for p in rng.integers(0, 12, (400, 3))]
    points += [p for p in points[:50]]
    beats = lambda a, b: a[0] <= b[0] and a[1] <= b[1] and a[2] >= b[2] and a != b
    expected = sorted(p for p in points if not any(beats(q, p) for q in points))
    rows = spark.createDataFrame([*points, (None, 0, 99)], "a int, b int, c int").repartition(4)
    assert sorted(map(tuple, skyline.undominated(rows, ["a", "b"], ["c"]).collect())) == expected
    assert skyline.undominated(rows.where(F.lit(False)), ["a"], ["c"]).count() == 0


def test_planted_groups_are_found(spark):
    """Made-up applicants who apply within one of five groups of colleges, and now and then elsewhere."""
    rng = random.Random(3)
    members = [list(range(100 * g, 100 * g + 8)) for g in range(5)]
    rows = []
    for who in range(600):
        home = rng.choice(members)
        rows += [(who, c) for c in rng.sample(home, 3)] + ([(who, rng.choice(rng.choice(members)))] if who % 4 == 0 else [])
    applications = spark.createDataFrame([*rows, (9999, 77777)], "applicant_id long, unit_id long")
    got = sorted(map(tuple, college_applicant_groups(applications).collect()))
    assert [r[:3] for r in got] == [(c, group[0], 8) for group in members for c in group]
    assert all(0.7 * shared <= inside < shared for *_, shared, inside in got)
    assert sorted(map(tuple, college_applicant_groups(applications.repartition(3)).collect())) == got
    assert college_applicant_groups(applications.limit(0)).count() == 0


def test_selectivity_is_not_gathered_in_one_place(spark):
    """The colleges' numbers stay in stored tables; none are handed back from a local list or array."""
    rows = [(who, c, int(c < who % 5)) for who in range(60) for c in range(5)]
    found = college_selectivity(spark.createDataFrame(rows, "applicant_id long, unit_id long, admitted int"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan
    assert [r.unit_id for r in found.orderBy("selectivity").collect()] == list(range(5))
