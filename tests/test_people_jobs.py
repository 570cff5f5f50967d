"""Erasure, segments and click prediction: hand-made examples, laws and plain searches."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from adlens.operators import clicks
from adlens.operators.segments import describe_segments, segment_people
from adlens.plans import people as jobs
from adlens.plans.profiles import profile_store
from tests.conftest import make_log

WEIGHTS = "person_id string, tag string, weight bigint"


def test_erasure_covers_all_ids_of_a_person(spark, scratch):
    # Device ids and log lines made up for the test.
    log = make_log(spark, [{"sessionid": "s1", "imei": "1", "mac": "a"}, {"sessionid": "s2", "mac": "a", "idfa": "x"},
                           {"sessionid": "s2", "mac": "a", "idfa": "x"}, {"sessionid": "s3", "imei": "2"}, {"sessionid": "s4"}])
    lines = spark.createDataFrame([(1, "q,x,,"), (2, "x"), (3, "x ,1x"), (4, "a,x,1,9"), (5, ""), (6, "2,7")], "line_no bigint, value string")
    profiles = spark.createDataFrame(
        [("ID: x", "20260424", "t,1"), ("ID: x", "20260425", "t,1"), ("MC: a", "20260424", "t,1"), ("IM: 2", "20260424", "t,1"),
         ("7", "20260424", "t,1"), ("IM: 9", "20260424", "t,1")], "user_id string, day string, tags string")
    requests = spark.createDataFrame([("IM: 1",), ("ID: x",), ("ID: x",), ("7",), ("IM: 9",), ("IM: ",), ("im: 2",), (None,)], "user_id string")

    def erase(log, lines, profiles, out):
        return sorted(map(tuple, jobs.run_erase_people(spark, requests, log, lines, profiles, out).collect()))

    assert erase(log, lines, profiles, f"{scratch}/a") == [
        ("7", 0, 0, 1), ("ID: x", 3, 3, 3), ("IM: ", 0, 0, 0), ("IM: 1", 3, 3, 3), ("IM: 9", 0, 1, 1), ("im: 2", 0, 0, 0)]
    left = spark.read.parquet(f"{scratch}/a/log"), spark.read.parquet(f"{scratch}/a/lines"), profile_store(f"{scratch}/a/profiles").read(spark)
    assert [sorted(r[0] for r in df.collect()) for df in left] == [["s3", "s4"], [3, 5, 6], ["IM: 2"]]
    assert left[0].columns == log.columns
    again = erase(*left, f"{scratch}/b")
    assert len(again) == 6 and all(r[1:] == (0, 0, 0) for r in again)


def test_erasing_again_finds_nothing(spark, data_dir, scratch):
    log, lines, profiles = (spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("ad_log", "ad_log_lines", "profile_store"))
    requests = profiles.where("day = '20260424'").select("user_id")
    first = jobs.run_erase_people(spark, requests, log, lines, profiles, f"{scratch}/a")
    assert first.where("log_rows > 0 and profiles > 0").count() > 0
    again = jobs.run_erase_people(spark, requests, spark.read.parquet(f"{scratch}/a/log"), spark.read.parquet(f"{scratch}/a/lines"),
                                  profile_store(f"{scratch}/a/profiles").read(spark), f"{scratch}/b")
    assert again.count() == first.count() and again.where("log_rows + lines + profiles > 0").count() == 0


def vectors_of(weights):
    """People's names and their unit vectors, zero for those without a telling tag."""
    persons, tags = sorted({p for p, _, _ in weights}), sorted({t for _, t, _ in weights})
    matrix = np.zeros((len(persons), len(tags)))
    for p, t, w in weights:
        matrix[persons.index(p), tags.index(t)] = w
    matrix *= np.log(len(persons) / (matrix > 0).sum(axis=0))
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return persons, matrix / np.where(length > 0, length, 1)


def similarities(units, segment, k):
    sums = np.stack([units[segment == s].sum(axis=0) for s in range(k)])
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return (units * (sums / np.where(length > 0, length, 1))[segment]).sum(axis=1)


def best_division(units, k, starts=30):
    """The highest mean similarity of many plain searches from random people."""
    chance, best = np.random.default_rng(1), 0
    for _ in range(starts):
        centres = units[chance.choice(len(units), k, replace=False)]
        for _ in range(30):
            segment = (units @ centres.T).argmax(axis=1)
            sums = np.stack([units[segment == s].sum(axis=0) for s in range(k)])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
        best = max(best, similarities(units, segment, k).mean())
    return best


def test_segments_are_near_the_best_division(spark):
    chance = random.Random(4)
    weights = {(f"p{p:03d}", f"g{p % 6}-{chance.randrange(12)}"): chance.randint(1, 4) for p in range(150) for _ in range(5)}
    weights |= {(f"p{p:03d}", f"t{int(40 * chance.random() ** 2)}"): chance.randint(1, 3) for p in range(150) for _ in range(3)}
    weights |= {(f"p{p:03d}", "everyone"): 3 for p in range(152)}     # two people have nothing else
    rows = [(p, t, w) for (p, t), w in weights.items()]
    persons, sums = segment_people(spark.createDataFrame(rows, WEIGHTS), 8)
    got = {r.person_id: (r.segment, r.similarity) for r in persons.collect()}
    names, units = vectors_of(rows)
    assert sorted(got) == names and {s for s, _ in got.values()} == set(range(1, 9))
    segment = np.array([got[p][0] - 1 for p in names])
    expected = similarities(units, segment, 8)
    assert [got[p][1] for p in names] == pytest.approx(list(expected), abs=1e-9)
    assert got["p151"][1] == 0
    assert best_division(units, 8) <= 1.1 * expected.mean()
    told = {r.segment: r for r in describe_segments(persons, sums, 3).collect()}
    assert sum(r.people for r in told.values()) == 152
    assert all(len(r.tags) == 3 and "everyone" not in r.tags for r in told.values() if r.people > 2)


@pytest.mark.parametrize("people, k", [(3, 5), (5, 5), (6, 1), (0, 4)])
def test_few_people_and_many_segments(spark, people, k):
    rows = [(f"p{p}", f"t{p}", 1) for p in range(people)]
    persons, _ = segment_people(spark.createDataFrame(rows, WEIGHTS), k)
    got = persons.collect()
    assert len(got) == people and len({r.segment for r in got}) == min(people, k)


def test_people_without_telling_tags_fill_segments(spark):
    persons, _ = segment_people(spark.createDataFrame([(f"p{p}", "same", 2) for p in range(5)], WEIGHTS), 3)
    got = persons.collect()
    assert {r.segment for r in got} == {1, 2, 3} and {r.similarity for r in got} == {0.0}


def ads(chance, day, n):
    """Made-up ads that are clicked more often in slot 1 than elsewhere."""
    for i in range(n):
        slot = chance.randrange(3)
        clicked = chance.random() < (0.5 if slot == 1 else 0.1)
        yield {"sessionid": f"{day}-{i}", "requestmode": 3 if clicked else 2, "iseffective": 1, "adspacetype": slot,
               "appid": f"A{int(300 * chance.random() ** 3)}", "requestdate": f"{day} 10:00:00", "client": None if i % 7 == 0 else 1}


def test_clicks_follow_what_was_learned(spark, scratch):
    chance = random.Random(8)
    rows = [*ads(chance, "2026-05-01", 3000), *ads(chance, "2026-05-02", 3000), *ads(chance, "2026-05-03", 1500)]
    rows += [rows[-1] | {"sessionid": "again", "requestmode": 2}, rows[-1] | {"sessionid": "again", "requestmode": 3, "callbackdate": "x"},
             {"requestdate": "2026-05-04 10:00:00", "requestmode": 1, "iseffective": 1}]
    log = make_log(spark, rows)
    got = jobs.run_predict_clicks(spark, log, f"{scratch}/model").collect()
    assert len(got) == 1502 and all(0 <= r.score <= 1 for r in got)
    twice = [r for r in got if r.sessionid == "again"]
    assert {r.clicked for r in twice} == {0, 1} and len({r.score for r in twice}) == 1
    slot = {r["sessionid"]: r["adspacetype"] for r in rows if "sessionid" in r}
    for number, share in ((0, 0.1), (1, 0.5), (2, 0.1)):
        assert np.mean([r.score for r in got if slot[r.sessionid] == number]) == pytest.approx(share, abs=0.05)
    learned = np.mean([r["requestmode"] == 3 for r in rows[:6000]])

    def loss(scores):
        return -np.mean([math.log(s if r.clicked else 1 - s) for r, s in zip(got, scores)])

    assert loss([r.score for r in got]) < 0.95 * loss([learned] * len(got))
    model = PipelineModel.load(f"{scratch}/model")
    latest = clicks.shown_ads(log).where("day = '20260503'")
    assert sorted(map(tuple, clicks.score_clicks(latest, model).collect())) == sorted(map(tuple, got))


def test_clicks_without_a_pattern_are_scored_alike(spark, scratch):
    chance = random.Random(2)
    rows = [r | {"requestmode": 3 if chance.random() < 0.2 else 2, "advertisersid": chance.randrange(500)}
            for day in ("2026-05-01", "2026-05-02") for r in ads(chance, day, 10_000)]
    got = jobs.run_predict_clicks(spark, make_log(spark, rows), f"{scratch}/model").collect()
    share = np.mean([r["requestmode"] == 3 for r in rows[:10_000]])
    clicked, score = np.array([r.clicked for r in got]), np.array([r.score for r in got])
    loss = [-np.mean(np.where(clicked == 1, np.log(s), np.log(1 - s))) for s in (score, np.full(len(got), share))]
    assert loss[0] <= 1.01 * loss[1]


def test_nothing_to_learn_from(spark, scratch):
    one_day = make_log(spark, list(ads(random.Random(1), "2026-05-01", 20)))
    assert jobs.run_predict_clicks(spark, one_day, f"{scratch}/a").count() == 0
    undated = make_log(spark, [{"requestmode": m, "iseffective": 1} for m in (2, 3)])
    assert jobs.run_predict_clicks(spark, undated, f"{scratch}/b").count() == 0
    assert jobs.run_predict_clicks(spark, one_day.where("false"), f"{scratch}/c").count() == 0
    never = one_day.where("requestmode = 2").unionByName(make_log(spark, [{"requestmode": 3, "iseffective": 1, "requestdate": "2026-05-02"}]))
    assert [r.score for r in jobs.run_predict_clicks(spark, never, f"{scratch}/d").collect()] == [0.0]
