"""The greedy choice of tiles equals a plain one, however few candidates are compared at a time."""

import random

import pytest

from tessera.operators.coverage import greedy_reach
from tessera.plans.tiles import max_reach_tiles


def plain_choice(pairs, places):
    reach, seen, out = {}, set(), []
    for place, device in pairs:
        reach.setdefault(place, set()).add(device)
    while len(out) < places:
        place = min(reach, key=lambda p: (-len(reach[p] - seen), p))
        new = reach[place] - seen
        if not new:
            break
        seen |= new
        out.append((len(out) + 1, place, len(new), len(seen)))
    return out


@pytest.mark.parametrize("candidates", [1, 3, 500])
def test_choice_equals_a_plain_one(spark, candidates):
    rnd = random.Random(5)
    pairs = sorted({(f"t{int(rnd.paretovariate(1)) % 20:02d}", f"d{rnd.randrange(60)}") for _ in range(200)})
    reach = spark.createDataFrame(pairs, "place string, device_id string")
    for places in (4, 30):
        assert [tuple(r) for r in greedy_reach(reach, places, candidates).collect()] == plain_choice(pairs, places)


def test_no_devices_no_tiles(spark):
    assert greedy_reach(spark.createDataFrame([], "place string, device_id string"), 5).isEmpty()


def test_tiles_of_a_table(spark, sf001):
    rows = max_reach_tiles(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].new_devices >= 1
    assert all(a.new_devices >= b.new_devices for a, b in zip(rows, rows[1:]))
    assert rows[-1].total_devices == sum(r.new_devices for r in rows)
