"""Hand-computed reports and profiles on small logs built here, one case per quirk."""

from adlens.operators import audits, dictionary, geo, identity, ingest, tags
from adlens.schema import AD_LOG_SCHEMA
from tests.conftest import make_log


def funnel_rows(spark):
    cols = ["provincename", "cityname", "requestmode", "processnode", "iseffective",
            "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]
    raw = [
        ("North", "Alder", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
        ("North", "Alder", 1, 2, 1, 1, 1, 0, 0, 500.0, 500.0),
        ("North", "Alder", 1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
        ("North", "Alder", 2, 0, 1, 1, 1, 1, 0, 3000.0, 1500.0),
        ("South", "Birch", 3, 0, 1, 0, 1, 1, 9, 9000.0, 9000.0),
        ("South", "Birch", 2, 3, 0, 1, 1, 1, 9, 9000.0, 9000.0),
    ]
    return make_log(spark, [dict(zip(cols, r)) for r in raw])


def dictionary_lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")


def test_dictionary_parsing_and_last_line_wins(spark):
    # Made-up dictionary lines, some deliberately short or padded with empty fields.
    lines = ["h0\tname\th2\th3\tid", "a\tOld\tx\ty\ta1", "a\tb\tc", "a\tNew\tx\ty\ta1\t\t",
             "a\t\tx\ty\ta2", ""]
    entries = dictionary.parse_app_dictionary(dictionary_lines(spark, lines))
    assert sorted(tuple(r) for r in entries.collect()) == [
        ("a1", "New", 3), ("a1", "Old", 1), ("a2", "", 4), ("id", "name", 0)]
    deduped = dict(dictionary.dedupe_dictionary(entries).collect())
    assert deduped == {"id": "name", "a1": "New", "a2": ""}


def test_publish_replaces_names_and_keeps_other_ids(spark):
    current = spark.createDataFrame([("a1", "Old"), ("a3", "Kept")], "appid string, appname string")
    entries = spark.createDataFrame([("a1", ""), ("a2", "New")], "appid string, appname string")
    once = dictionary.publish_entries(current, entries)
    assert sorted(tuple(r) for r in once.collect()) == [("a1", ""), ("a2", "New"), ("a3", "Kept")]
    twice = dictionary.publish_entries(once, entries)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_user_id_priority_and_whitespace_ids(spark):
    # Device ids below are made up for the test.
    log = make_log(spark, [
        {"sessionid": "s1", "imei": "", "mac": "", "openudid": "op1", "idfa": "id1"},
        {"sessionid": "s2", "imei": " ", "imeisha1": "sha"},
        {"sessionid": "s3", "imei": "　"},
        {"sessionid": "s4", "imei": "86X", "mac": "m"},
        {"sessionid": "s5", "idfa": " "},
    ])
    got = dict(identity.user_ids(log).collect())
    assert got == {"s1": "OP: op1", "s2": "IMS: sha", "s4": "IM: 86X", "s5": "ID:  "}


def test_ad_slot_type_tags(spark):
    log = make_log(spark, [{"imei": "u", "adspacetype": c} for c in (-1, 0, 9, 10, 123, None)])
    got = sorted(r.tag for r in tags.generate_tags(log, ["ad_slot_type"]).collect())
    assert got == ["LC09", "LC10", "LC123"]


def test_keyword_tags_keep_repeats_and_drop_stop_words(spark):
    log = make_log(spark, [{"imei": "u", "keywords": "news|ab|TV版|news|ninechars|  spaced|TV版 |😀😀"},
                           {"imei": "u", "keywords": None}])
    stop = spark.createDataFrame([("TV版",), ("TV版",)], "word string")
    got = sorted(r.tag for r in tags.generate_tags(log, ["keywords"], stop_words=stop).collect())
    assert got == ["K  spaced", "KTV版 ", "Knews", "Knews", "K😀😀"]


def test_area_tags_strip_trailing_commas(spark):
    log = make_log(spark, [{"imei": "u", "longer": "116.310003", "lat": "39.991957"}])
    for areas, expected in [("Campus,Market,", ["Campus", "Market"]), (",A", ["", "A"]),
                            (",,", []), ("  ", []), ("", [])]:
        cache = spark.createDataFrame([("wx4ew8q6", areas)], "geohash string, areas string")
        got = sorted(r.tag for r in tags.generate_tags(log, ["business_areas"], areas=cache).collect())
        assert got == expected, areas


def profile_inputs(spark):
    # Device ids, names and positions below are made up for the test.
    log = make_log(spark, [
        {"imei": "111", "mac": "aa", "adspacetype": 3, "adspacetypename": "banner", "appid": "a1",
         "adplatformproviderid": 7, "client": 1, "networkmannername": "Wifi", "ispname": "Telco",
         "provincename": "North", "cityname": "Alder", "keywords": "news|ab|TV版|news",
         "longer": "116.310003", "lat": "39.991957"},
        {"imei": "111", "adspacetype": 0, "appid": "a9", "adplatformproviderid": 7, "client": 1,
         "networkmannername": "WIFI", "provincename": "North", "keywords": "news|ninechars",
         "longer": "10", "lat": "50"},
        {"imei": " ", "adspacetype": 1},
        {"adspacetype": 1},
    ])
    app_names = spark.createDataFrame([("a1", "Reader")], "appid string, appname string")
    cache = spark.createDataFrame([("wx4ew8q6", "Campus,Market")], "geohash string, areas string")
    stop = spark.createDataFrame([(w,) for w in ["电视剧", "最新更新", "TV版", "配音语种"]], "word string")
    return log, app_names, cache, stop


EXPECTED_PROFILE = (
    "1 Android D00010001,2,APPReader,1,APPnull,1,CN7,2,Campus,1,Knews,3,LC03,1,LNbanner,1,"
    "Market,1,Telco,1,WIFI D00020001,1,ZCAlder,1,ZPNorth,2,_   D00020005,1"
)


def test_profile_worked_example(spark):
    log, app_names, cache, stop = profile_inputs(spark)
    weights = tags.user_tag_weights(tags.event_tags(log, app_names, cache, stop))
    got = tags.format_profiles(weights).collect()
    assert [(r.user_id, r.tags) for r in got] == [("IM: 111", EXPECTED_PROFILE)]


def test_stop_words_take_only_the_keywords_part_of_a_total(spark):
    log, app_names, _, stop = profile_inputs(spark)
    # A made-up area whose name is also the tag of a keyword that is a stop word.
    cache = spark.createDataFrame([("wx4ew8q6", "KTV版,Market")], "geohash string, areas string")
    got = tags.event_tag_weights(log, app_names, cache, stop.unionByName(stop))
    weights = {(r.user_id, r.tag): r.weight for r in got.collect()}
    assert weights["IM: 111", "KTV版"] == 1 and weights["IM: 111", "Knews"] == 3
    one_by_one = tags.user_tag_weights(tags.event_tags(log, app_names, cache, stop))
    assert weights == {(r.user_id, r.tag): r.weight for r in one_by_one.collect()}


def test_profile_does_not_depend_on_partitioning(spark):
    log, app_names, cache, stop = profile_inputs(spark)
    for n in (1, 3, 7):
        spread = log.repartition(n)
        weights = tags.user_tag_weights(tags.event_tags(spread, app_names, cache, stop))
        assert tags.format_profiles(weights).first().tags == EXPECTED_PROFILE


def test_explode_profiles_reads_pairs(spark):
    # Made-up stored profiles, some deliberately malformed.
    store = spark.createDataFrame([
        ("u1", "d", "A,2,B b,1"), ("u2", "d", "A,x"), ("u3", "d", "A,1,B"), ("u4", "d", ""),
        ("u5", "d", "a,b,1"), ("u6", "d", ",3"),
    ], "user_id string, day string, tags string")
    got = sorted(tuple(r) for r in tags.explode_profiles(store).collect())
    assert got == [("u1", "d", "A", 2), ("u1", "d", "B b", 1), ("u6", "d", "", 3)]


def test_ingest_drops_short_lines_and_types_fields(spark):
    # Made-up raw lines: one well formed, the others deliberately short or only commas.
    good = ["s1"] + ["7"] * 84
    good[8], good[9], good[24] = " 12", " 1.5 ", "North"
    lines = [",".join(good), ",".join(good[:84]), ",".join(good + ["extra"]), "," * 84, "," * 85]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = ingest.ingest_lines(df).collect()
    assert len(out) == 3
    first = out[0]
    assert first.sessionid == "s1" and first.requestmode == 0 and first.adprice == 1.5
    assert first.provincename == "North" and first.adorderid == 7
    assert out[2].sessionid == "" and out[2].mediatype == 0


def test_unresolved_cells_take_smallest_point(spark):
    cells = spark.createDataFrame([("c1", 2.0, 1.0), ("c1", 1.0, 5.0), ("c1", 1.0, 3.0),
                                   ("c2", 1.0, 1.0), ("c3", 1.0, 1.0), ("c4", 1.0, 1.0)],
                                  "geohash string, lon double, lat double")
    cache = spark.createDataFrame([("c2", "A"), ("c3", ""), ("c4", " ,")], "geohash string, areas string")
    got = sorted(tuple(r) for r in geo.unresolved_cells(cells, cache).collect())
    assert got == [("c1", 1.0, 3.0), ("c3", 1.0, 1.0)]


def test_app_lookup_sql_function(spark):
    from adlens.operators.sql import register_app_lookup

    d = spark.createDataFrame([("a1", "Reader"), ("A1", "Other")], "appid string, appname string")
    fn = register_app_lookup(spark, d)
    spark.createDataFrame([("a1",), ("a2",), (None,), ("A1",)], "appid string") \
        .createOrReplaceTempView("ids_for_lookup")
    got = dict(spark.sql(f"SELECT appid, {fn}(appid) FROM ids_for_lookup").collect())
    assert got == {"a1": "Reader", "a2": "暂无", None: "暂无", "A1": "Other"}


def test_caller_rules_through_the_extension_point(spark):
    from pyspark.sql import functions as F

    # Made-up events for the test.
    log = make_log(spark, [{"imei": "u1", "provincename": "North", "keywords": "a|b"},
                           {"imei": "u2", "provincename": ""}])
    events = identity.with_user_id(log)
    rules = [
        tags.rule_from_tag(F.when(F.col("provincename") != "", F.concat(F.lit("P:"), "provincename")), 5),
        F.transform(F.split("keywords", r"\|"), lambda w: F.struct(w.alias("tag"), F.lit(2).alias("weight"))),
        F.lit(None).cast("array<struct<tag:string,weight:bigint>>"),
    ]
    got = sorted(tuple(r) for r in tags.apply_tag_rules(events, rules).collect())
    assert got == [("IM: u1", "P:North", 5), ("IM: u1", "a", 2), ("IM: u1", "b", 2), ("IM: u2", "", 2)]


def test_blank_fields_by_hand(spark):
    log = make_log(spark, [{"imei": None, "mac": "a"}, {"imei": " \t", "mac": "b"}, {"imei": "", "mac": "\u00a0"}])
    got = {tuple(r) for r in audits.blank_field_audit(log, ["imei", "mac"]).collect()}
    assert got == {("imei", 1, 3), ("mac", 0, 0)}


def test_numeric_fields_by_hand(spark):
    # Made-up log lines, some with a deliberately malformed integer or double.
    int_at, double_at = AD_LOG_SCHEMA.names.index("requestmode"), AD_LOG_SCHEMA.names.index("adprice")
    lines = []
    for integer, double in (("7", "1.5"), ("x", "1.5"), ("3.5", "one"), ("", "")):
        fields = ["1"] * len(AD_LOG_SCHEMA)
        fields[int_at], fields[double_at] = integer, double
        lines.append(",".join(fields))
    got = {r.column_name: (r.empty, r.invalid) for r in ingest.numeric_field_audit(dictionary_lines(spark, lines)).collect()}
    assert got.pop("requestmode") == (1, 2) and got.pop("adprice") == (1, 1)
    assert len(got) == 35 and set(got.values()) == {(0, 0)}


def test_cell_areas_and_coverage_by_hand(spark):
    cells = spark.createDataFrame([("s1", "c1"), ("s2", "c1"), ("s3", "c2"), ("s4", "c3"), ("s5", "c4")],
                                  "sessionid string, geohash string")
    cache = spark.createDataFrame([("c1", "A,B"), ("c2", ""), ("c9", "Z")], "geohash string, areas string")
    found = {r.sessionid: r.areas for r in geo.event_areas(cells, cache).collect()}
    assert found == {"s1": "A,B", "s2": "A,B", "s3": "", "s4": None, "s5": None}
    assert {tuple(r) for r in geo.cache_coverage(cells, cache).collect()} == {("hit", 2, 1), ("empty", 1, 1), ("miss", 2, 2)}


def test_user_id_sources_by_hand(spark):
    # Device ids are made up for the test.
    log = make_log(spark, [{"imei": "1"}, {"imei": "1", "mac": "a"}, {"imei": "2"}, {"mac": "a"}, {}])
    got = {tuple(r) for r in identity.user_id_source_mix(identity.user_ids(log)).collect()}
    assert got == {("IM", 3, 2), ("MC", 1, 1)}


def test_tag_reach_and_top_tags_by_hand(spark):
    rows = spark.createDataFrame([("u1", "Knews"), ("u1", "Knews"), ("u2", "Knews"), ("u1", "Kfood"), ("u2", "Kcars")],
                                 "user_id string, tag string")
    top = audits.top_tags(audits.tag_reach(rows), k=2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "Knews", 3, 2), (2, "Kcars", 1, 1)]


def test_users_per_tag_by_hand(spark):
    stored = spark.createDataFrame([("u1", "20260501", "A,2,B,1"), ("u2", "20260501", "A,3"), ("u1", "20260502", "A,1")],
                                   "user_id string, day string, tags string")
    got = {tuple(r) for r in audits.users_per_tag(tags.explode_profiles(stored)).collect()}
    assert got == {("20260501", "A", 2, 5), ("20260501", "B", 1, 1), ("20260502", "A", 1, 1)}
