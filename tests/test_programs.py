"""The command-line programs, run in-process over the smallest tables."""

import pytest

from adlens.__main__ import main
from adlens.plans.areas import area_cache_store
from adlens.plans.dictionary import app_name_store
from adlens.plans.ingest import daily_log_store
from adlens.plans.people import person_profile_store
from adlens.plans.profiles import profile_store


def test_ingest_then_report_programs(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert main(["ingest", f"{folder}/ad_log_lines.parquet", f"{scratch}/log", "--format", "parquet"]) == 0
    log = spark.read.parquet(f"{scratch}/log")
    assert len(log.columns) == 85 and log.count() > 0
    assert main(["location-counts", f"{scratch}/log", f"{scratch}/counts"]) == 0
    assert spark.read.json(f"{scratch}/counts").count() > 0
    assert main(["dimension-reports", f"{scratch}/log", f"{scratch}/dims", "--jdbc-url",
                 "jdbc:derby:memory:adlens_dims;create=true"]) == 0
    assert spark.read.jdbc("jdbc:derby:memory:adlens_dims", "clientct").count() == spark.read.parquet(f"{scratch}/dims/os").count() > 0
    assert main(["load-lines", f"{folder}/ad_log_lines.parquet", f"{scratch}/rejected", "--store", f"{scratch}/daily"]) == 0
    assert 0 < daily_log_store(f"{scratch}/daily").read(spark).count() <= log.count()
    assert main(["location-report", f"{scratch}/log", "--jdbc-url",
                 "jdbc:derby:memory:adlens_programs;create=true"]) == 0
    database = "jdbc:derby:memory:adlens_media;create=true"
    assert main(["media-report", f"{folder}/app_dict_lines.parquet", f"{scratch}/log", "--format", "parquet",
                 "--key", "appname", "--jdbc-url", database]) == 0
    assert spark.read.jdbc(database, "mediacnt1").columns[0].lower() == "appname"
    with pytest.raises(SystemExit):
        main(["location-report", f"{scratch}/log"])


def test_profile_programs_publish_refresh_and_build(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    names, cache, store = f"{scratch}/names", f"{scratch}/cache", f"{scratch}/profiles"
    assert main(["publish-dictionary", f"{folder}/app_dict_lines.parquet", "--store", names, "--format", "parquet"]) == 0
    assert app_name_store(names).read(spark).count() > 0
    assert main(["refresh-areas", f"{folder}/ad_log.parquet", "--responses",
                 f"{folder}/geo_responses.parquet", "--cache-store", cache,
                 "--seed-cache", f"{folder}/area_cache.parquet"]) == 0
    assert area_cache_store(cache).current_versions() == {None: 1}
    args = ["build-profiles", f"{folder}/ad_log.parquet", f"{folder}/stop_words.parquet",
            "20260501", "--app-names", names, "--responses", f"{folder}/geo_responses.parquet",
            "--cache-store", cache, "--profile-store", store, "--format", "parquet"]
    assert main(args) == 0
    first = sorted(map(tuple, profile_store(store).read(spark).collect()))
    assert main(args) == 0
    assert sorted(map(tuple, profile_store(store).read(spark).collect())) == first
    assert {r[1] for r in first} == {"20260501"}
    assert main(["build-person-profiles", *args[1:-3], f"{scratch}/persons", "--format", "parquet"]) == 0
    assert 0 < person_profile_store(f"{scratch}/persons").read(spark).count() <= len(first)


def test_tag_weight_program_resumes_after_a_stop(spark, data_dir, scratch):
    from adlens.operators import tags
    from adlens.sources.readers import read_ad_log
    from adlens.streaming import running
    from tests.oracle import rows_of

    folder = f"{data_dir}/sf0.001"
    names, cache, incoming = f"{scratch}/names", f"{scratch}/cache", f"{scratch}/incoming"
    assert main(["publish-dictionary", f"{folder}/app_dict_lines.parquet", "--store", names, "--format", "parquet"]) == 0
    assert main(["refresh-areas", f"{folder}/ad_log.parquet", "--responses", f"{folder}/geo_responses.parquet",
                 "--cache-store", cache, "--seed-cache", f"{folder}/area_cache.parquet"]) == 0
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    args = ["stream-tag-weights", incoming, f"{folder}/stop_words.parquet", "--format", "parquet",
            "--app-names", names, "--cache-store", cache, "--checkpoint", f"{scratch}/ck",
            "--output", f"{scratch}/out", "--compact"]
    early = "crc32(sessionid) % 2 = 0"
    for part in (log.where(early), log.where(f"not ({early})")):
        part.write.mode("append").parquet(incoming)
        assert main(args) == 0
    tagged = tags.event_tags(log, app_name_store(names).read(spark).select("appid", "appname"),
                             area_cache_store(cache).read(spark), spark.read.parquet(f"{folder}/stop_words.parquet"))
    assert rows_of(running.read_stream_user_tag_weights(spark, f"{scratch}/out")) == rows_of(tags.user_tag_weights(tagged))
