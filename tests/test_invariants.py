"""Laws that hold between queries over the same tables."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import audits, identity, tags
from adlens.operators.dictionary import dedupe_dictionary, parse_app_dictionary
from adlens.schema import MEASURE_NAMES
from adlens.sources.readers import read_ad_log


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def totals(df):
    return tuple(df.agg(*[F.sum(m).alias(m) for m in MEASURE_NAMES]).first())


def test_weights_sum_to_tag_rows(spark, folder):
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    t = tags.event_tags(log, spark.read.parquet(f"{folder}/app_names.parquet"),
                        tags.effective_areas(spark.read.parquet(f"{folder}/area_cache.parquet"),
                                             spark.read.parquet(f"{folder}/geo_responses.parquet")),
                        spark.read.parquet(f"{folder}/stop_words.parquet"))
    n = t.count()
    assert tags.user_tag_weights(t).agg(F.sum("weight")).first()[0] == n
    per_generator = 0
    for name in tags.GENERATORS:
        per_generator += tags.generate_tags(
            log, [name], spark.read.parquet(f"{folder}/app_names.parquet"),
            tags.effective_areas(spark.read.parquet(f"{folder}/area_cache.parquet"),
                                 spark.read.parquet(f"{folder}/geo_responses.parquet")),
            spark.read.parquet(f"{folder}/stop_words.parquet")).count()
    assert per_generator == n


def test_approximate_users_within_five_percent(spark, folder):
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    events = identity.with_user_id(log)
    for keys in (["provincename", "cityname"], ["appid"]):
        approx = audits.approx_distinct_users(events, keys)
        exact = events.groupBy(*keys).agg(F.count_distinct("user_id").alias("exact"))
        a = {tuple(r[k] for k in keys): r.users for r in approx.collect()}
        e = {tuple(r[k] for k in keys): r.exact for r in exact.collect()}
        assert a.keys() == e.keys()
        off = [k for k in e if abs(a[k] - e[k]) > 0.05 * e[k]]
        assert len(off) <= 0.05 * len(e)


def test_lookups_keep_row_counts(spark, folder):
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    from adlens.operators.dictionary import resolve_app_name, resolve_media_name

    d = dedupe_dictionary(parse_app_dictionary(spark.read.parquet(f"{folder}/app_dict_lines.parquet")))
    assert resolve_media_name(log, d).count() == log.count()
    names = spark.read.parquet(f"{folder}/app_names.parquet")
    assert resolve_app_name(log, names).count() == log.count()


@pytest.mark.parametrize("build", [
    lambda log, side: audits.blank_field_audit(log),
    lambda log, side: tags.user_tag_weights(tags.event_tags(log, side["names"], side["areas"],
                                                             side["stop"])),
    lambda log, side: identity.user_id_source_mix(identity.user_ids(log)),
])
def test_results_do_not_depend_on_partitioning(spark, data_dir, build):
    from tests.oracle import rows_of

    folder = f"{data_dir}/odd"
    log = read_ad_log(spark, f"{folder}/ad_log.parquet")
    side = {
        "dict": dedupe_dictionary(parse_app_dictionary(
            spark.read.parquet(f"{folder}/app_dict_lines.parquet"))),
        "names": spark.read.parquet(f"{folder}/app_names.parquet"),
        "areas": tags.effective_areas(spark.read.parquet(f"{folder}/area_cache.parquet"),
                                      spark.read.parquet(f"{folder}/geo_responses.parquet")),
        "stop": spark.read.parquet(f"{folder}/stop_words.parquet"),
    }
    assert rows_of(build(log, side)) == rows_of(build(log.repartition(7), side))
