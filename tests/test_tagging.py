import datetime as dt

from pyspark.sql import functions as F

from soundtrail.operators import tagging

D = dt.date(2024, 1, 8)
SCHEMA = ("row_key string, device_id string, event_date date, album_id string, anchor_id string, "
          "play_time_s int, country string, province string, city string, os_name string, model_num string")


def ev(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def tags_of(df):
    return sorted((r.row_key, r.tag, r.weight) for r in df.collect())


def test_duration_levels_keep_the_gap(spark):
    times = [60, 359, 660, 1259, 1260, 1859, 1860, -61, 0, 59, 360, 659, None]
    rows = [(f"k{i}", "d", D, None, None, t, "c", "p", "x", None, None) for i, t in enumerate(times)]
    out = {r.row_key: r.tag for r in tagging.single_tagger(ev(spark, rows), "duration_tags").collect()}
    level = {k: v.removeprefix("interested_program_time_level_") for k, v in out.items()}
    assert level == {"k0": "0_5", "k1": "0_5", "k2": "10_20", "k3": "10_20", "k4": "20_30",
                     "k5": "20_30", "k6": "30_plus"}


def test_interest_tags_no_separator_and_blank_ids(spark):
    rows = [("k1", "d", D, "7", "null", None, None, None, None, None, None),
            ("k2", "d", D, " ", "\t", None, None, None, None, None, None)]
    assert tags_of(tagging.single_tagger(ev(spark, rows), "interest_tags")) == [
        ("k1", "interested_album_id7", 1), ("k1", "interested_anchor_idnull", 1)]


def test_area_and_device_tags(spark):
    rows = [("k1", "M1", D, None, None, None, "unknown", None, "Zé", "Android", "M1"),
            ("k2", "d2", D, None, None, None, " ", "p", "c", None, None)]
    assert tags_of(tagging.single_tagger(ev(spark, rows), "area_tags")) == [
        ("k1", "area_unknown_unknown_Zé", 1)]
    assert tags_of(tagging.single_tagger(ev(spark, rows), "device_tags")) == [
        ("k1", "device_Android", 1), ("k1", "device_M1", 1), ("k2", "device_d2", 1)]


def test_window_bounds_of_profiles(spark):
    rows = [(f"k{d}", "dev", D + dt.timedelta(days=d), "7", None, None, None, None, None, None, None)
            for d in (-1, 0, 6, 7)]
    prof = tagging.tag_profiles(ev(spark, rows), D).collect()
    assert [(r.device_id, r.tag, r.weight) for r in prof] == [("dev", "interested_album_id7", 2)]


def test_custom_tagger_does_not_change_others(spark):
    rows = [("k1", "d", D, "7", "3", 125, "C", "P", "X", "Android", "M")]
    df = ev(spark, rows)

    def zong_free_tagger():
        return F.array(F.struct(F.lit("custom").alias("tag"), F.lit(2).cast("bigint").alias("weight")))

    base = tags_of(tagging.apply_taggers(df, ["interest_tags", "duration_tags"]))
    more = tags_of(tagging.apply_taggers(df, ["interest_tags", "duration_tags", zong_free_tagger]))
    assert [t for t in more if t[1] != "custom"] == base
    assert ("k1", "custom", 2) in more


def test_equal_tags_from_two_taggers_add(spark):
    rows = [("k1", "d", D, "7", None, None, None, None, None, None, None)]
    out = tags_of(tagging.apply_taggers(ev(spark, rows), ["interest_tags", "interest_tags"]))
    assert out == [("k1", "interested_album_id7", 2)]


def test_backfill_matches_single_windows(spark):
    rows = [(f"k{i}", f"d{i % 3}", D + dt.timedelta(days=i % 10), str(i % 4), None, 70 * i, None, None,
             None, None, None) for i in range(60)]
    df = ev(spark, rows)
    back = {(r.start_date, r.device_id, r.tag): r.weight for r in tagging.tag_profile_backfill(df).collect()}
    starts = sorted({k[0] for k in back})
    assert starts[0] == D and starts[-1] == D + dt.timedelta(days=3)
    for s in starts:
        single = {(s, r.device_id, r.tag): r.weight for r in tagging.tag_profiles(df, s).collect()}
        assert {k: v for k, v in back.items() if k[0] == s} == single


def test_tagging_job_with_an_empty_week(spark, scratch):
    from soundtrail.plans import jobs

    rows = [("k1", "d", D, "7", None, None, None, None, None, None, None)]
    out = jobs.tagging_job(spark, ev(spark, rows), D + dt.timedelta(days=30), f"{scratch}/profiles")
    assert out.count() == 0
    assert jobs.tagging_job(spark, ev(spark, rows), D, f"{scratch}/profiles").count() == 1
