"""Command-line programs: ``python -m adlens <program> ...`` (or through spark-submit).

Each program takes its inputs and outputs as paths, builds a session with the
recommended settings and runs one job. Stores (app names, area cache, profiles) are
versioned folders; a program reads their current version and publishes a new one.
"""

from __future__ import annotations

import argparse
import os
import pkgutil
import sys

from adlens.plans import areas, dictionary, ingest, people, profiles, reports
from adlens.operators.reports import LOCATION_KEYS
from adlens.schema import APP_NAMES_DDL, MEASURE_NAMES
from adlens.session import build_session
from adlens.sources.readers import LINE_FORMATS, read_ad_log, read_numbered_lines, read_stop_words_text
from adlens.sources.writers import append_jdbc
from adlens.streaming import running


def _stop_words(spark, path: str, fmt: str):
    return spark.read.parquet(path).select("word") if fmt == "parquet" else read_stop_words_text(spark, path)


def _add_format(parser: argparse.ArgumentParser, what: str) -> None:
    parser.add_argument("--format", default="text", choices=LINE_FORMATS, help=f"how the {what} is stored")


def _add_database(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--jdbc-url", required=required)
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", metavar="NAME",
                        help="environment variable that holds the password")


def _credentials(args: argparse.Namespace) -> dict[str, str]:
    found = {"user": args.jdbc_user} if args.jdbc_user else {}
    return found | ({"password": os.environ[args.jdbc_password_env]} if args.jdbc_password_env else {})


def _current_cache(spark, store, seed: str | None):
    if store.current_versions() or seed is None:
        return store.read(spark)
    return spark.read.parquet(seed)


def _app_names(spark, store: str):
    return dictionary.app_name_store(store).read(spark).select(*[c.split()[0] for c in APP_NAMES_DDL.split(",")])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__)
    sub = parser.add_subparsers(dest="program", required=True)

    p = sub.add_parser("ingest", help="raw log lines to typed Parquet")
    p.add_argument("src")
    p.add_argument("dst")
    _add_format(p, "log")

    p = sub.add_parser("load-lines", help="add numbered raw lines (Parquet) to a typed log kept by request day")
    p.add_argument("lines")
    p.add_argument("quarantine")
    p.add_argument("--store", required=True, help="versioned daily log folder")

    p = sub.add_parser("validate-lines", help="check field counts, quarantine rejected lines")
    p.add_argument("lines")
    p.add_argument("quarantine")
    _add_format(p, "log")

    p = sub.add_parser("location-counts", help="event counts as JSON folders per province/city")
    p.add_argument("log")
    p.add_argument("out")

    p = sub.add_parser("location-report", help="province/city funnel appended to a table")
    p.add_argument("log")
    _add_database(p)
    p.add_argument("--table", default="procity")

    p = sub.add_parser("dimension-reports",
                       help="carrier, network, device and OS funnels from one scan, as Parquet")
    p.add_argument("log")
    p.add_argument("out")
    _add_database(p, required=False)

    p = sub.add_parser("media-report", help="app funnel appended to a table")
    p.add_argument("dictionary")
    p.add_argument("log")
    _add_database(p)
    p.add_argument("--table", help="default: mediacnt, or mediacnt1 for the key appname")
    p.add_argument("--key", default="name", choices=["name", "appname"])
    _add_format(p, "dictionary")

    p = sub.add_parser("publish-dictionary", help="publish the app dictionary to the name store")
    p.add_argument("dictionary")
    p.add_argument("--store", required=True, help="versioned app-name store folder")
    _add_format(p, "dictionary")

    p = sub.add_parser("refresh-areas", help="resolve missing or empty cells of the area cache")
    p.add_argument("log")
    p.add_argument("--responses", required=True, help="stored geocoder answers")
    p.add_argument("--cache-store", required=True, help="versioned area-cache folder")
    p.add_argument("--seed-cache", help="initial cache when the store is still empty")

    p = sub.add_parser("geocode-backlog", help="ask a geocoder about unresolved cells within its quota")
    p.add_argument("log")
    p.add_argument("--quota", type=int, default=300, help="cells that this run may ask about")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="stored geocoder answers")
    source.add_argument("--geocoder", metavar="MODULE:FUNCTION", type=pkgutil.resolve_name,
                        help="live service: a function from a pandas frame of geohash, lon, lat to response texts")
    p.add_argument("--cache-store", required=True, help="versioned area-cache folder")
    p.add_argument("--seed-cache", help="initial cache when the store is still empty")

    for name, text in (("build-profiles", "daily tag profiles, upserted per user and day"),
                       ("build-person-profiles", "daily tag profiles of persons, whose device ids are linked by the log")):
        p = sub.add_parser(name, help=text)
        p.add_argument("log")
        p.add_argument("stop_words")
        p.add_argument("day")
        _add_format(p, "stop-word list")
        p.add_argument("--app-names", required=True, help="versioned app-name store folder")
        p.add_argument("--responses", required=True)
        p.add_argument("--cache-store", required=True)
        p.add_argument("--seed-cache")
        p.add_argument("--profile-store", required=True, help="versioned profile store folder")

    p = sub.add_parser("stream-location-report", help="running funnel over arriving log files")
    p.add_argument("log_dir")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--max-files", type=int, default=running.DEFAULT_MAX_FILES)
    p.add_argument("--compact", action="store_true",
                   help="snapshot the report afterwards so later reads skip old batches")

    p = sub.add_parser("stream-tag-weights", help="running tag weights per user over arriving log files")
    p.add_argument("log_dir")
    p.add_argument("stop_words")
    _add_format(p, "stop-word list")
    p.add_argument("--app-names", required=True, help="versioned app-name store folder")
    p.add_argument("--cache-store", required=True, help="versioned area-cache folder")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--max-files", type=int, default=running.DEFAULT_MAX_FILES)
    p.add_argument("--compact", action="store_true",
                   help="snapshot the weights afterwards so later reads skip old batches")

    args = parser.parse_args(argv)
    spark = build_session(f"adlens-{args.program}")

    if args.program == "ingest":
        ingest.run_ingest(spark, args.src, args.dst, args.format)
    elif args.program == "load-lines":
        ingest.run_load_lines(spark, read_numbered_lines(spark, args.lines, "parquet"),
                              ingest.daily_log_store(args.store), args.quarantine)
    elif args.program == "validate-lines":
        ingest.run_validate_lines(spark, args.lines, args.quarantine, args.format).groupBy("accepted").count().show()
    elif args.program == "location-counts":
        reports.run_location_counts_json(spark, args.log, args.out)
    elif args.program == "location-report":
        reports.run_location_report(spark, args.log, args.jdbc_url, args.table, _credentials(args))
    elif args.program == "dimension-reports":
        for name, report in reports.run_dimension_reports(spark, args.log).items():
            report.write.mode("errorifexists").parquet(f"{args.out}/{name}")
            if args.jdbc_url:
                append_jdbc(report, args.jdbc_url, reports.DIMENSION_TABLES[report.columns[0]], _credentials(args))
    elif args.program == "media-report":
        reports.run_media_report(spark, args.dictionary, args.log, args.jdbc_url, args.table,
                                 args.key, _credentials(args), args.format)
    elif args.program == "publish-dictionary":
        dictionary.run_publish(spark, args.dictionary, dictionary.app_name_store(args.store), fmt=args.format)
    elif args.program == "refresh-areas":
        store = areas.area_cache_store(args.cache_store)
        areas.run_refresh_areas(spark, read_ad_log(spark, args.log),
                                _current_cache(spark, store, args.seed_cache),
                                spark.read.parquet(args.responses), store)
    elif args.program == "geocode-backlog":
        store = areas.area_cache_store(args.cache_store)
        areas.run_geocode_backlog(
            spark, read_ad_log(spark, args.log), _current_cache(spark, store, args.seed_cache),
            spark.read.parquet(args.responses) if args.responses else None, store, args.quota, args.geocoder,
        ).groupBy("outcome").count().show()
    elif args.program in ("build-profiles", "build-person-profiles"):
        store = areas.area_cache_store(args.cache_store)
        build, profile_store = {
            "build-profiles": (profiles.run_build_profiles, profiles.profile_store),
            "build-person-profiles": (people.run_build_person_profiles, people.person_profile_store),
        }[args.program]
        build(spark, read_ad_log(spark, args.log), _stop_words(spark, args.stop_words, args.format), args.day,
              _app_names(spark, args.app_names), _current_cache(spark, store, args.seed_cache),
              spark.read.parquet(args.responses), store, profile_store(args.profile_store))
    elif args.program == "stream-location-report":
        running.run_stream_location_report(spark, args.log_dir, args.checkpoint, args.output,
                                           args.max_files).awaitTermination()
        if args.compact:
            running.compact_running_aggregate(spark, args.output, LOCATION_KEYS, MEASURE_NAMES,
                                              running.LOCATION_REPORT_DDL)
    elif args.program == "stream-tag-weights":
        running.run_stream_user_tag_weights(
            spark, args.log_dir, _app_names(spark, args.app_names), areas.area_cache_store(args.cache_store).read(spark),
            _stop_words(spark, args.stop_words, args.format), args.checkpoint, args.output,
            args.max_files).awaitTermination()
        if args.compact:
            running.compact_running_aggregate(spark, args.output, ["user_id", "tag"], ["weight"],
                                              running.TAG_WEIGHTS_DDL)
    return 0


if __name__ == "__main__":
    sys.exit(main())
