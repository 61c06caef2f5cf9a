"""Groups of companions and centrality against brute force. All names are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from reelsync.operators import people
from reelsync.plans.people import frequent_companions, people_network


def casts(spark, films):
    return people.people_of(spark.createDataFrame(
        [(str(at), film[::2], film[1::2]) for at, film in enumerate(films)], "_id string, cast array<string>, directors array<string>"))


@pytest.mark.parametrize("least", [2, 3])
def test_groups_by_brute_force(spark, least):
    draw = random.Random(least)
    crew = [f"crew {at}" for at in range(20)]  # always together
    films = [[f"p{int(draw.random() ** 2 * 12)}" for _ in range(draw.randrange(7))] for _ in range(60)]
    films += [crew + ["p1", "p2"], crew + ["p2", None], crew + ["p1"], [], ["alone"]]
    found = {(tuple(row.people), row.documents) for row in people.frequent_groups(casts(spark, films), least).collect()}
    sets = [frozenset(name for name in film if name) for film in films]
    closed, fresh = set(), set(sets)
    while fresh:  # every complete group is what some documents have in common
        closed |= fresh
        fresh = {a & b for a, b in itertools.product(fresh, sets)} - closed
    want = {(tuple(sorted(group)), count) for group in closed if len(group) > 1
            if (count := sum(group <= film for film in sets)) >= least}
    assert found == want and any(len(group) >= 20 for group, _ in want)


def test_mining_tasks_follow_the_documents(spark, monkeypatch):
    plain, parts = people.FPGrowth, []
    monkeypatch.setattr(people, "DOCUMENTS_PER_TASK", 10)
    monkeypatch.setattr(people, "FPGrowth", lambda **given: parts.append(given.get("numPartitions")) or plain(**given))
    found = people.frequent_groups(casts(spark, [["p1", "p2"]] * 35), 2).collect()
    assert parts == [4] and [(row.people, row.documents) for row in found] == [(["p1", "p2"], 35)]


def test_centrality_equals_the_exact_solution(spark):
    draw = random.Random(5)
    films = [sorted({f"p{int(draw.random() ** 2 * 40)}" for _ in range(draw.randrange(1, 7))}) for _ in range(50)] + [["alone"]]
    found = {row.person: row for row in people.centrality(casts(spark, films)).collect()}
    names = sorted(found)
    step = np.zeros((len(names), len(names)))
    for film in films:
        for one, other in itertools.product(film, film):
            step[names.index(other), names.index(one)] += 1 / len(film) / sum(one in f for f in films)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    assert np.allclose([found[name].score for name in names], exact, rtol=1e-3)
    assert all(found[name].documents == sum(name in film for film in films) for name in names)


def test_whole_tables(spark, tiny, odd):
    for data in (tiny, odd):
        scores = people_network(spark, data).collect()
        assert sum(row.score for row in scores) == pytest.approx(1, rel=1e-3)
        assert all(len(row.people) > 1 and row.documents > 1 for row in frequent_companions(spark, data).collect())
    assert people.centrality(casts(spark, [[]])).count() == people.frequent_groups(casts(spark, [[]]), 2).count() == 0
