"""City names, hot spots and units sent together; dispatches are made up for the test."""

import datetime
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators.graph import connected_groups
from campusflow.operators.nearby import ground_distance_m, nearby_before
from campusflow.operators.spelling import group_spellings, one_apart, plain_form
from campusflow.plans import call_patterns
from tests.conftest import as_bag


def one_edit(a, b):
    return a != b and (any(a[:i] + a[i + 1:] == b for i in range(len(a))) or any(b[:i] + b[i + 1:] == a for i in range(len(b)))
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_plain_forms(spark):
    cities = {" LARK\t  PORT ": "lark port", "Larkpört": "larkport", "Larkpört": "larkport", "ÉỘ": "eo", "": "", None: None}
    rows = spark.createDataFrame([(c,) for c in cities], "city STRING").select("city", plain_form(F.col("city"))).collect()
    assert dict(map(tuple, rows)) == cities


def test_values_one_character_apart(spark):
    pick = random.Random(4)
    words = sorted({"".join(pick.choices("abc", k=pick.randrange(1, 8))) for _ in range(150)} | {"larkport", "larkports", "arkport", "lakrport"})
    found = one_apart(spark.createDataFrame([(w,) for w in words], "value STRING")).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a, b in itertools.combinations(words, 2) if min(len(a), len(b)) >= 5 and one_edit(a, b)]


def test_groups_follow_chains_and_aliases(spark):
    values = ["Larkport", "LARKPORT ", "Larkprt", "Larkpr", "LP", "lp", "Treasure Quay", "Lima", "Lime", "SF"]
    groups = group_spellings(spark.createDataFrame([(v,) for v in values], "value STRING"), {"LP": "Larkport", "SF": "San Fresco"})
    found = defaultdict(set)
    for value, meaning in groups.collect():
        found[meaning].add(value)
    assert sorted(map(sorted, found.values())) == [["LARKPORT ", "LP", "Larkport", "Larkpr", "Larkprt", "lp"], ["Lima"], ["Lime"], ["SF"], ["Treasure Quay"]]


def test_connected_groups_of_chain_star_and_single_nodes(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (5, 999)]
    nodes = [(i,) for i in [*range(100, 141), *range(7, 30), 5, 6]]
    found = connected_groups(spark.createDataFrame(nodes, "node INT"), spark.createDataFrame(edges, "a INT, b INT"))
    assert dict(found.collect()) == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 30), 7), 5: 5, 6: 6}


def test_city_names_reach_every_dispatch(spark, tmp_path):
    cities = ["LP", "Larkport", "Larkport", "LARKPORT", "LARKPORT", " Quay", "Quay ", "", "  ", None]
    calls = spark.createDataFrame([(str(i), c) for i, c in enumerate(cities)] * 2, "RowID STRING, City STRING")
    for _ in range(2):
        names = call_patterns.clean_cities(calls, f"{tmp_path}/named", {"LP": "Larkport"})
    assert as_bag(names.collect()) == as_bag([("LP", "LARKPORT", 1), ("Larkport", "LARKPORT", 2), ("LARKPORT", "LARKPORT", 2),
                                              (" Quay", "Quay", 1), ("Quay ", "Quay", 1)])
    stored = {r.RowID: r.city_name for r in spark.read.parquet(f"{tmp_path}/named").collect()}
    assert stored == {str(i): n for i, n in enumerate(["LARKPORT"] * 5 + ["Quay"] * 2 + [None] * 3)}


def plain_distance(a, b):
    place = lambda lat, lon: (math.cos(math.radians(lat)) * math.cos(math.radians(lon)),
                              math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat)))
    return 2 * 6_371_000 * math.asin(min(1, math.dist(place(*a), place(*b)) / 2))


@pytest.mark.parametrize("centre", [(37.7, -122.4), (-0.001, 179.999), (89.999, 20.0)])
def test_neighbours_against_all_pairs(spark, centre):
    pick, start = random.Random(1), datetime.date(2018, 1, 1)
    places = [((centre[0] + pick.gauss(0, 0.004) if centre[0] < 89 else pick.uniform(89.99, 90)),
               ((centre[1] + (pick.gauss(0, 0.004) if centre[0] < 89 else pick.uniform(0, 340))) + 180) % 360 - 180) for _ in range(60)]
    events = [(pick.choice("xy"), *pick.choice(places), start + datetime.timedelta(pick.randrange(60))) for _ in range(300)]
    found = nearby_before(spark.createDataFrame(events, "type STRING, lat DOUBLE, lon DOUBLE, day DATE"), "type", 500, 10).collect()
    expected = set()
    for i, (kind, lat, lon, day) in enumerate(events):
        near = [e[3] for k, e in enumerate(events) if k != i and e[0] == kind and 0 <= (day - e[3]).days <= 10
                and plain_distance((lat, lon), e[1:3]) <= 500]
        if near:
            expected.add((kind, lat, lon, day, len(near), min(near)))
    assert len(expected) > 100 and set(map(tuple, found)) == expected


def test_distance_of_a_degree(spark):
    row = spark.range(1).select(ground_distance_m(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))).first()
    assert row[0] == pytest.approx(math.pi * 6_371_000 / 180)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_units_against_counting_all_sets(spark, sf_dir, name):
    folder = sf_dir.replace("sf0.01", name)
    calls, times = defaultdict(set), defaultdict(int)
    for call, unit in spark.read.parquet(f"{folder}/fire_calls.parquet").select("CallNumber", "UnitID").collect():
        calls[call].add(unit)
    for units in calls.values():
        for size in range(2, len(units) + 1):
            for group in itertools.combinations(sorted(units), size):
                times[group] += 1
    for share in (0.001, 0.003):
        expected = [("+".join(g), len(g), n) for g, n in times.items() if n >= max(2, share * len(calls))]
        assert as_bag(call_patterns.units_sent_together(spark, folder, share).collect()) == as_bag(expected)
