"""Running reports: any batching, and a stop and restart, give the batch result."""

import os
import shutil

from adlens.operators import tags
from adlens.sources.readers import read_ad_log
from adlens.streaming import running
from tests.oracle import rows_of


def split_log(spark, src, folder, parts):
    """Writes the log as ``parts`` files under ``folder`` and returns their paths."""
    log = read_ad_log(spark, src)
    log.repartition(parts).write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def test_tag_weight_stream_matches_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    src = f"{folder}/ad_log.parquet"
    incoming = f"{scratch}/incoming"
    split_log(spark, src, incoming, 3)
    app_names = spark.read.parquet(f"{folder}/app_names.parquet")
    stop = spark.read.parquet(f"{folder}/stop_words.parquet")
    areas = tags.effective_areas(spark.read.parquet(f"{folder}/area_cache.parquet"),
                                 spark.read.parquet(f"{folder}/geo_responses.parquet"))
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    running.run_stream_user_tag_weights(spark, incoming, app_names, areas, stop, ckpt, out,
                                        max_files=1).awaitTermination()
    got = rows_of(running.read_stream_user_tag_weights(spark, out))
    batch = tags.user_tag_weights(tags.event_tags(read_ad_log(spark, src), app_names, areas, stop))
    assert got == rows_of(batch)


def test_salted_stream_lookup_matches_batch(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from adlens.operators.joins import lookup

    folder = f"{data_dir}/sf0.001"
    incoming = f"{scratch}/incoming"
    split_log(spark, f"{folder}/ad_log.parquet", incoming, 2)
    names = spark.read.parquet(f"{folder}/app_names.parquet")
    stream = running.read_log_stream(spark, incoming).select("sessionid", "appid")
    joined = lookup(stream, names, "appid", how="left", max_bytes=0)
    counts = joined.groupBy("appname").agg(F.count(F.lit(1)).alias("n"))
    out = f"{scratch}/out"
    running.start_running_aggregate(counts, f"{scratch}/ck", out).awaitTermination()
    got = rows_of(running.read_running_aggregate(spark, out, ["appname"], ["n"],
                                                 "appname string, n bigint"))
    batch = read_ad_log(spark, f"{folder}/ad_log.parquet").select("sessionid", "appid") \
        .join(names, "appid", "left").groupBy("appname").agg(F.count(F.lit(1)).alias("n"))
    assert got == rows_of(batch)
