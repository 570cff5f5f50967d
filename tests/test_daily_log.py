"""Loading raw lines by day: any split and order of the loads gives the same log."""

import random

import pytest

from adlens.plans.ingest import daily_log_store, run_load_lines
from adlens.sources.versioned import ConcurrentCommit


def line(session: str, date: str, end: str = "") -> str:
    return ",".join([session, *["0"] * 10, date, *["x"] * 73]) + end


# Made up for the test.
LINES = [
    (1, line("a", "2026-05-01 08:00:00")), (2, line("b", "2026-05-02 09:00:00")), (3, line("a", "2026-05-01 08:00:00")),
    (4, line("a", "2026-05-01 08:00:00", "\r")), (5, line("c", "")), (6, line("d", "2026-02-30 08:00:00")),
    (7, line("e", "2019-12-31")), (8, line("f", "２０２６-05-01 08:00:00")), (9, "too,short"), (10, ""),
    (11, line("b", "2026-05-02 09:00:00")), (12, line("g", "2026-05-02 23:59:59")),
]
EXPECTED = [(1, "20260501", "a"), (2, "20260502", "b"), (4, "20260501", "a"), (5, "unknown", "c"), (6, "unknown", "d"),
            (7, "20191231", "e"), (8, "unknown", "f"), (12, "20260502", "g")]


def load(spark, store, rows, quarantine):
    run_load_lines(spark, spark.createDataFrame(rows, "line_no bigint, value string"), store, quarantine)


def content(spark, store):
    return sorted((r.line_no, r.day, r.sessionid) for r in store.read(spark).collect())


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_splits_and_order_do_not_matter(spark, scratch, seed):
    rows = list(LINES)
    cuts = [0, len(rows)]
    if seed is not None:
        chance = random.Random(seed)
        chance.shuffle(rows)
        cuts = [0, 3, 7, len(rows)]
    store = daily_log_store(f"{scratch}/log")
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        load(spark, store, rows[a:b], f"{scratch}/rejected-{k}")
    assert content(spark, store) == EXPECTED
    before = store.snapshot()
    load(spark, store, rows, f"{scratch}/rejected-again")
    assert content(spark, store) == EXPECTED
    assert store.snapshot() == before, "nothing was written"
    rejected = spark.read.parquet(*[f"{scratch}/rejected-{k}" for k in range(len(cuts) - 1)])
    assert sorted(r.line_no for r in rejected.collect()) == [9, 10]


def test_late_lines_add_files_and_typed_columns(spark, scratch):
    store = daily_log_store(f"{scratch}/log")
    load(spark, store, LINES[:2], f"{scratch}/r1")
    first = store.snapshot(["20260501"])["20260501"]
    load(spark, store, [(20, line("late", "2026-05-01 01:00:00"))], f"{scratch}/r2")
    assert store.snapshot(["20260501"])["20260501"][1:] == first, "the day kept its files"
    row = store.read(spark).where("sessionid = 'late'").first()
    assert len(row) == 88 and row.requestdate == "2026-05-01 01:00:00" and row.advertisersid == 0


def test_a_load_that_meets_another_one_is_refused(spark, scratch):
    store = daily_log_store(f"{scratch}/log")
    load(spark, store, LINES[:2], f"{scratch}/r1")
    since = store.snapshot(["20260501"])
    load(spark, store, [(20, line("other", "2026-05-01 01:00:00"))], f"{scratch}/r2")
    before = content(spark, store)
    with pytest.raises(ConcurrentCommit):
        store.commit(store.read(spark, ["20260501"]), ["20260501"], since, add=True)
    assert content(spark, store) == before
