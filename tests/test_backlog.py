"""Asking a geocoder about unresolved cells within its quota."""

from pyspark.sql import functions as F

from adlens.__main__ import main
from adlens.operators.backlog import ask_within_quota, backlog, in_order
from adlens.plans.areas import area_cache_store


def partial_service(cells):
    """A stand-in for a geocoder that fails for cells whose code ends in a digit."""
    return [None if cell[-1].isdigit() else '{"status": 1}' for cell in cells["geohash"]]


def test_positions_over_many_tasks(spark):
    rows = spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("v")).repartition(13)
    assert in_order(rows, F.desc("v")).where("position != 5000 - v").isEmpty()
    assert in_order(rows.limit(0), F.col("v")).isEmpty()


def test_known_empty_cells_come_last_and_the_quota_holds(spark):
    # Made-up cells: e is known to be empty, k has areas, the others were never asked about.
    cells = spark.createDataFrame([(c, float(i), 1.0) for i, c in enumerate("eeeekkabbcc1")], "geohash string, lon double, lat double")
    cache = spark.createDataFrame([("e", ""), ("k", "Old Town")], "geohash string, areas string")
    waiting = backlog(cells, cache)
    responses = spark.createDataFrame(
        [("b", '{"status": "1"}'), ("c", '{"status": "0"}'), ("1", "{"), ("e", '{"status": 1}')], "geohash string, response string")
    found = ask_within_quota(waiting, 4, responses).orderBy("position").select("geohash", "lon", "events", "outcome").collect()
    assert list(map(tuple, found)) == [("b", 7.0, 2, "answered"), ("c", 9.0, 2, "failed"), ("1", 11.0, 1, "failed"),
                                       ("a", 6.0, 1, "failed"), ("e", 0.0, 4, "waiting")]


def test_program_with_a_live_service(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    args = ["geocode-backlog", f"{folder}/ad_log.parquet", "--cache-store", f"{scratch}/cache", "--seed-cache",
            f"{folder}/area_cache.parquet", "--geocoder", f"{__name__}:partial_service", "--quota", "7"]
    seed = dict(spark.read.parquet(f"{folder}/area_cache.parquet").select("geohash", "areas").collect())
    assert main(args) == 0
    stored = dict(area_cache_store(f"{scratch}/cache").read(spark).select("geohash", "areas").collect())
    new = stored.keys() - seed.keys()
    assert seed.items() <= stored.items() and len(new) <= 7
    assert all(stored[cell] == "" and not cell[-1].isdigit() for cell in new)
