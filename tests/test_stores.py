"""Versioned stores: new versions become visible only when complete; upserts are laws."""

import glob
import os
from concurrent.futures import ThreadPoolExecutor

from adlens.plans.dictionary import app_name_store
from adlens.plans.profiles import profile_store, run_upsert_profiles
from adlens.sources.versioned import MARKER


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_unpartitioned_versions(spark, scratch):
    store = app_name_store(f"{scratch}/names")
    assert store.read(spark).count() == 0
    store.commit(spark.createDataFrame([("a1", "One")], "appid string, appname string"))
    store.commit(spark.createDataFrame([("a1", "Two")], "appid string, appname string"))
    assert rows(store.read(spark)) == [("a1", "Two")]
    assert store.current_versions() == {None: 2}


def test_uncommitted_version_is_invisible(spark, scratch):
    store = app_name_store(f"{scratch}/names")
    store.commit(spark.createDataFrame([("a1", "One")], "appid string, appname string"))
    # A write that never finished: data without its marker.
    spark.createDataFrame([("a1", "Broken")], "appid string, appname string") \
        .write.parquet(f"{scratch}/names/version=00000002")
    assert rows(store.read(spark)) == [("a1", "One")]
    store.commit(spark.createDataFrame([("a1", "Three")], "appid string, appname string"))
    assert store.current_versions() == {None: 3}
    assert rows(store.read(spark)) == [("a1", "Three")]


def test_two_writers_leave_one_complete_version(spark, scratch):
    ddl = "user_id string, day string, tags string"
    runs = [spark.createDataFrame([(f"u{i}", f"d{i % 3}", f"{run},1") for i in range(60)], ddl).repartition(4)
            for run in ("one", "two")]
    for attempt in range(3):
        store = profile_store(f"{scratch}/profiles-{attempt}")
        with ThreadPoolExecutor() as pool:
            list(pool.map(store.commit, runs))
        for day in ("d0", "d1", "d2"):
            got = rows(store.read(spark, [day]))
            assert got in [rows(r.where(f"day = '{day}'")) for r in runs]


def test_profile_upsert_replaces_only_written_cells(spark, scratch):
    store = profile_store(f"{scratch}/profiles")
    ddl = "user_id string, day string, tags string"
    base = spark.createDataFrame([("A", "d1", "x,1"), ("B", "d1", "y,1"), ("A", "d0", "z,1")], ddl)
    run_upsert_profiles(spark, spark.createDataFrame([("A", "d1", "new,2")], ddl), "d1", store, base)
    after = rows(store.read_over(spark, base))
    assert after == [("A", "d0", "z,1"), ("A", "d1", "new,2"), ("B", "d1", "y,1")]
    run_upsert_profiles(spark, spark.createDataFrame([("A", "d1", "new,2")], ddl), "d1", store, base)
    assert rows(store.read_over(spark, base)) == after
    assert glob.glob(f"{scratch}/profiles/day=d1/version=00000002-*/{MARKER}")
    assert not os.path.exists(f"{scratch}/profiles/day=d0")


def test_publish_twice_changes_nothing(spark, data_dir):
    from adlens.plans.dictionary import run_publish
    from adlens.plans.common import output_folder

    folder = f"{data_dir}/sf0.001"
    store = app_name_store(output_folder(spark, "publish-test"))
    first = rows(run_publish(spark, f"{folder}/app_dict_lines.parquet", store, fmt="parquet",
                             current=spark.read.parquet(f"{folder}/app_names.parquet")))
    second = rows(run_publish(spark, f"{folder}/app_dict_lines.parquet", store, fmt="parquet"))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_refresh_twice_gives_same_cache(spark, data_dir):
    from adlens.operators import geo
    from adlens.plans.areas import area_cache_store, run_refresh_areas
    from adlens.plans.common import output_folder
    from adlens.sources.readers import read_ad_log

    folder = f"{data_dir}/sf0.01"
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    responses = spark.read.parquet(f"{folder}/geo_responses.parquet")
    store = area_cache_store(output_folder(spark, "refresh-test"))
    first = run_refresh_areas(spark, log, spark.read.parquet(f"{folder}/area_cache.parquet"),
                              responses, store)
    first_rows = rows(first)
    still_empty = geo.unresolved_cells(geo.event_cells(log, keep=[]), first)
    second = run_refresh_areas(spark, log, first, responses, store)
    assert rows(second) == first_rows
    # The second run asks only about cells that are still empty or missing.
    asked = {r[0] for r in geo.resolve_cells(still_empty, responses).collect()}
    empty = {g for g, a in first_rows if a == ""}
    assert asked <= empty
