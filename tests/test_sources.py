"""Raw text inputs and the pluggable cell resolver."""

import json

from adlens.operators import dictionary, geo
from adlens.sources.readers import read_numbered_lines


def test_last_dictionary_line_wins_across_splits(spark, scratch):
    path = f"{scratch}/dict.txt"
    with open(path, "w", encoding="utf-8") as out:
        for i in range(20000):
            out.write(f"x\tname{i}\tx\tx\tapp{i % 7}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_numbered_lines(spark, path, "text")
        assert lines.rdd.getNumPartitions() > 1
        got = dict(dictionary.dedupe_dictionary(dictionary.parse_app_dictionary(lines)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {f"app{k}": f"name{max(i for i in range(20000) if i % 7 == k)}" for k in range(7)}
    assert got == expected


def stub_service(cells):
    """A made-up geocoder for the test: no areas when the cell ends in a digit, otherwise
    two areas named after its first characters."""
    answers = []
    for cell in cells["geohash"]:
        areas = [] if cell[-1].isdigit() else [{"name": "area_" + cell[:2]}, {"name": "zone_" + cell[:1]}]
        answers.append(json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": areas}}}))
    return answers


def test_resolver_service_fills_the_cache(spark):
    cells = spark.createDataFrame([("wx4ew8qh", 116.31, 39.99), ("wx4ew8q1", 116.3, 39.9),
                                   ("ws000000", 110.0, 20.0)], "geohash string, lon double, lat double")
    cache = spark.createDataFrame([("ws000000", "Known"), ("wx4ew8qh", "")], "geohash string, areas string")
    unresolved = geo.unresolved_cells(cells, cache)
    answered = geo.extract_areas(geo.resolve_cells_with(unresolved, stub_service))
    refreshed = dict(geo.merge_areas(cache, answered).collect())
    assert refreshed == {"ws000000": "Known", "wx4ew8qh": "area_wx,zone_w", "wx4ew8q1": ""}


def test_refresh_with_a_service_stores_a_version(spark, data_dir, scratch):
    from adlens.plans.areas import area_cache_store, run_refresh_areas
    from adlens.sources.readers import read_ad_log

    folder = f"{data_dir}/sf0.001"
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    cache = spark.read.parquet(f"{folder}/area_cache.parquet")
    store = area_cache_store(f"{scratch}/cache")
    refreshed = run_refresh_areas(spark, log, cache, None, store, resolver=stub_service)
    got = dict(refreshed.collect())
    asked = [r.geohash for r in geo.unresolved_cells(geo.event_cells(log, keep=[]), cache).collect()]
    assert asked
    for cell in asked:
        assert got[cell] == ("" if cell[-1].isdigit() else f"area_{cell[:2]},zone_{cell[:1]}")
    assert set(got) == set(dict(cache.collect())) | set(asked)


def test_each_cell_is_asked_once(spark, data_dir, scratch):
    from adlens.plans.areas import area_cache_store, run_refresh_areas
    from adlens.sources.readers import read_ad_log

    asked = f"{scratch}/asked"

    def counting_service(cells):
        with open(asked, "a", encoding="utf-8") as out:
            out.writelines(f"{cell}\n" for cell in cells["geohash"])
        return stub_service(cells)

    folder = f"{data_dir}/sf0.001"
    log, cache = read_ad_log(spark, f"{folder}/ad_log.parquet"), spark.read.parquet(f"{folder}/area_cache.parquet")
    run_refresh_areas(spark, log, cache, None, area_cache_store(f"{scratch}/cache"), resolver=counting_service)
    with open(asked, encoding="utf-8") as lines:
        cells = lines.read().split()
    expected = [r.geohash for r in geo.unresolved_cells(geo.event_cells(log, keep=[]), cache).collect()]
    assert sorted(cells) == sorted(expected)


def test_ingest_reads_text_and_tables_by_format_not_by_name(spark, data_dir, scratch):
    from adlens.plans.ingest import run_ingest, run_validate_lines
    from tests.oracle import rows_of

    lines = spark.read.parquet(f"{data_dir}/sf0.001/ad_log_lines.parquet").where("value not like '%\r%'")
    lines.write.parquet(f"{scratch}/table")
    lines.select("value").write.text(f"{scratch}/text.parquet")
    run_ingest(spark, f"{scratch}/table", f"{scratch}/a", "parquet")
    run_ingest(spark, f"{scratch}/text.parquet", f"{scratch}/b")
    a, b = rows_of(spark.read.parquet(f"{scratch}/a")), rows_of(spark.read.parquet(f"{scratch}/b"))
    assert a == b and a.total() > 100
    checked = run_validate_lines(spark, f"{scratch}/table", f"{scratch}/rejected", "parquet")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() == checked.where("not accepted").count() == lines.count() - a.total()


def test_shared_storage_is_required_on_a_cluster():
    from adlens.session import is_local

    assert is_local("local") and is_local("local[4]")
    assert not is_local("local-cluster[2,1,1024]") and not is_local("yarn") and not is_local("spark://a:7077")
