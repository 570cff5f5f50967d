"""Linked device ids and what is computed per person, against brute force and by hand."""

import math
import random
from collections import Counter, defaultdict

import pytest

from adlens.operators import people
from adlens.operators.attribution import attribute_clicks
from adlens.operators.components import connected_components
from adlens.plans import people as jobs
from adlens.plans import profiles
from tests.conftest import make_log


def least_reachable(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        x, y = sorted([root(a), root(b)])
        parent[y] = x
    return {x: root(x) for x in parent}


def chain(n):
    return [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(n)]


CHANCE = random.Random(5)
EDGES = [
    *chain(300),
    *(("hub", f"n{i:04d}") for i in range(3000)), ("n0001", "far"),
    *((f"r{CHANCE.randrange(300)}", f"r{CHANCE.randrange(300)}") for _ in range(200)),
    ("x", "y"), ("y", "x"), ("x", "y"),
]


def test_components_match_brute_force(spark):
    edges = [e for e in EDGES if e[0] != e[1]]
    loops = [("alone", "alone"), ("x", "x")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges + loops, "a string, b string")).collect()}
    assert got == least_reachable(edges)
    assert connected_components(spark.createDataFrame(loops[:1], "a string, b string")).count() == 0


def test_ids_are_linked_through_chains(spark):
    log = make_log(spark, [
        {"imei": "1", "mac": "a"}, {"mac": "a", "idfa": "x"}, {"idfa": "x", "imei": " 1"},
        {"imei": "a"},                       # the text of a mac in another column is another id
        {"imei": "　", "mac": "b"}, {"imei": "　", "mac": "c"},  # a blank id links nothing
        {"imei": "1", "mac": "a"}, {},
    ])
    got = {r.device_id: r.person_id for r in people.link_devices(log).collect()}
    assert got == {"IM: 1": "ID: x", "MC: a": "ID: x", "ID: x": "ID: x", "IM:  1": "ID: x",
                   "IM: a": "IM: a", "MC: b": "MC: b", "MC: c": "MC: c"}
    assert people.link_devices(log.where("false")).count() == 0


def test_only_ids_with_several_partners_are_searched_for_chains(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(people, "connected_components", lambda edges: searched.append(edges) or connected_components(edges))
    steady = [{"imei": str(i), "mac": f"m{i}", "idfa": f"x{i}"} for i in range(5)] * 2  # always carry the same ids
    linked = people.link_devices(make_log(spark, [*steady, {"imei": "7", "mac": "a"}, {"imei": "8", "mac": "a"}])).collect()
    assert len(linked) == 18 and len({r.person_id for r in linked}) == 6
    assert [tuple(r) for r in searched[0].collect()] == [("IM: 7", "IM: 8")]


def test_people_and_their_events_match_brute_force(spark):
    chance = random.Random(8)
    columns = {"imei": "IM", "mac": "MC", "androidid": "AD"}
    rows = [{c: chance.choice([None, "", " ", *map(str, range(40))]) for c in columns} for _ in range(60)] * 2
    carried = [[f"{columns[c]}: {v}" for c, v in r.items() if v and v.strip()] for r in rows]
    expected = least_reachable([(ids[0], i) for ids in carried for i in ids])
    log = make_log(spark, rows)
    counted = people.link_devices(log, count_events=True).collect()
    assert {r.device_id: r.person_id for r in counted} == expected and len(counted) == len(expected)
    assert sorted(map(tuple, people.link_devices(log).collect())) == sorted(expected.items())
    events = Counter()
    for r in counted:
        events[r.person_id] += r.events
    assert events == Counter(expected[ids[0]] for ids in carried if ids)


def test_profiles_merge_the_ids_of_a_person(spark):
    who = spark.createDataFrame([("IM: 1", "IM: 1"), ("MC: a", "IM: 1"), ("MC: b", "MC: b")], "device_id string, person_id string")
    weights = spark.createDataFrame([("IM: 1", "CN7", 2), ("MC: a", "CN7", 1), ("MC: a", "ZPNorth", 1), ("MC: b", "CN7", 4)],
                                    "user_id string, tag string, weight bigint")
    got = sorted(map(tuple, people.person_profiles(weights, who).collect()))
    assert got == [("IM: 1", 2, "CN7,3,ZPNorth,1"), ("MC: b", 1, "CN7,4")]


def test_profile_weights_add_up_to_the_tags(spark, data_dir):
    folder = f"{data_dir}/odd"
    built = jobs.build_person_profiles(spark, folder)
    pieces = [r.tags.split(",") for r in built.collect()]
    total = sum(int(w) for p in pieces for w in p[1::2])
    assert total == profiles.event_tags(spark, folder).count()
    persons = {r.person_id for r in jobs.link_device_ids(spark, folder).collect()}
    assert {r.person_id for r in built.select("person_id").collect()} == persons


def test_a_rerun_replaces_the_day_as_a_whole(spark, scratch):
    store = jobs.person_profile_store(f"{scratch}/store")
    rows = spark.createDataFrame([("p", "1", 1, "x,1"), ("q", "1", 1, "x,1"), ("p", "2", 1, "x,1")],
                                 "person_id string, day string, merged_ids bigint, tags string")
    store.commit(rows)
    store.commit(rows.where("day = '1' and person_id = 'q'"), ["1"])
    assert sorted((r.person_id, r.day) for r in store.read(spark).collect()) == [("p", "2"), ("q", "1")]
    store.commit(rows.where("false"), ["1"])
    assert sorted((r.person_id, r.day) for r in store.read(spark).collect()) == [("p", "2")]


def test_reach_and_frequency(spark):
    shown, clicked = {"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1}
    log = make_log(spark, [
        {"advertisersid": 7, "imei": "1", "mac": "a", **shown}, {"advertisersid": 7, "mac": "a", **shown},
        {"advertisersid": 7, "imei": "1", **clicked},
        {"advertisersid": 7, "imei": "2", **shown}, {"advertisersid": 7, "imei": "2", **shown},
        {"advertisersid": None, "imei": "2", **clicked},
        {"advertisersid": 7, **shown},                       # nobody's
        {"advertisersid": 8, "imei": "2", "requestmode": 1, "iseffective": 1},
    ])
    got = people.reach_frequency(log, people.link_devices(log))
    assert sorted(map(tuple, got.collect()), key=str) == [(7, 2, 2, 1), (None, 0, 1, 1)]


def test_clicks_go_to_the_latest_impression(spark):
    shown, clicked = {"requestmode": 2, "iseffective": 1, "advertisersid": 7}, {"requestmode": 3, "iseffective": 1, "advertisersid": 7}
    log = make_log(spark, [
        {"sessionid": "i1", "imei": "1", "mac": "a", "requestdate": "2026-04-30 23:59:58", **shown},
        {"sessionid": "i3", "mac": "a", "requestdate": "2026-05-01 10:00:05", **shown},
        {"sessionid": "i2", "imei": "1", "requestdate": "2026-05-01 10:00:05", **shown},
        {"sessionid": "c1", "imei": "1", "requestdate": "2026-05-01 09:00:00", **clicked},   # carried over ten hours
        {"sessionid": "c2", "mac": "a", "requestdate": "2026-05-01 10:00:05", **clicked},
        {"sessionid": "c2", "mac": "a", "requestdate": "2026-05-01 10:00:05", **clicked},
        {"sessionid": "c3", "mac": "a", "requestdate": "2026-04-30 23:00:00", **clicked},
        {"sessionid": "c4", "mac": "a", "requestdate": "2026-05-01 10:00", **clicked},
        {"sessionid": "c5", "requestdate": "2026-05-01 10:00:05", **clicked},
        {"sessionid": "c6", "mac": "a", "requestdate": "2026-05-01 10:00:05", **clicked, "advertisersid": None},
    ])
    got = attribute_clicks(log, people.link_devices(log)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("c1", 7, "i1", 32402), ("c2", 7, "i2", 0), ("c2", 7, "i2", 0), ("c3", 7, None, None), ("c4", 7, None, None),
        ("c5", 7, None, None), ("c6", None, None, None)], key=str)


def cosine_means(weights, seeds):
    """Mean cosine of everyone else with the seeds, pair by pair."""
    vectors, having = defaultdict(dict), Counter(t for _, t in weights)
    persons = {p for p, _ in weights}
    for (p, t), w in weights.items():
        vectors[p][t] = w * math.log(len(persons) / having[t])

    def cosine(p, q):
        dot = sum(v * vectors[q].get(t, 0) for t, v in vectors[p].items())
        lengths = math.prod(math.sqrt(sum(v * v for v in vectors[x].values())) for x in (p, q))
        return dot / lengths if lengths else 0.0

    return {p: sum(cosine(p, s) for s in seeds) / len(seeds) for p in persons - seeds}


def test_lookalikes_match_pairwise_cosines(spark):
    chance = random.Random(3)
    weights = {(f"p{p}", f"t{int(chance.random() ** 2 * 30)}"): chance.randint(1, 5) for p in range(40) for _ in range(6)}
    weights |= {(f"p{p}", "everyone") : 1 for p in range(42)}   # p40 and p41 have nothing else
    seeds = {"p1", "p2", "p3", "p40"}
    got = people.lookalikes(
        spark.createDataFrame([(p, t, w) for (p, t), w in weights.items()], "person_id string, tag string, weight bigint"),
        spark.createDataFrame([(s,) for s in seeds], "person_id string"))
    expected = cosine_means(weights, seeds)
    assert {r.person_id: pytest.approx(r.score, abs=1e-9) for r in got.collect()} == expected
    assert expected["p41"] == 0


def test_lookalikes_of_an_advertiser(spark, data_dir):
    folder = f"{data_dir}/odd"
    who = {r.device_id: r.person_id for r in jobs.link_device_ids(spark, folder).collect()}
    weights = Counter()
    for r in profiles.user_tag_weights(spark, folder).collect():
        weights[who[r.user_id], r.tag] += r.weight
    clicks = people.with_user_id(spark.read.parquet(f"{folder}/ad_log.parquet")).where(
        "advertisersid = 1000 and requestmode = 3 and iseffective = 1")
    seeds = {who[r.user_id] for r in clicks.select("user_id").collect()}
    got = {r.person_id: r.score for r in jobs.lookalike_people(spark, folder).collect()}
    assert got == pytest.approx(cosine_means(weights, seeds), abs=1e-9) and seeds
    assert jobs.lookalike_people(spark, folder, advertiser=-5).count() == 0
