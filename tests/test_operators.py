"""Operator semantics on small tables built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from sparkelt.functions.timefns import local_wall_clock, to_local_time
from sparkelt.operators.changes import diff_multisets, net_changes
from sparkelt.operators.snapshot import purge_orphans, purge_retention, refresh_bronze
from sparkelt.plans.staging_reports import hot_values

OPEN = dt.datetime(9999, 12, 31)


def _keys(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is not None, v))


def test_not_in_purge_follows_three_valued_logic(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = lambda keys: spark.createDataFrame([(k,) for k in keys], "k int")
    assert _keys(purge_orphans(child, parent([1]), "k")) == [None, 1]
    assert _keys(purge_orphans(child, parent([1, None]), "k")) == [None, 1, 2]
    assert _keys(purge_orphans(child, parent([]), "k")) == []


def test_retention_keeps_the_cutoff_instant_and_null_times(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 8)), (2, dt.datetime(2024, 1, 7, 23, 59, 59)), (3, None)],
        "k int, loaded_at timestamp_ntz")
    assert _keys(purge_retention(df, dt.datetime(2024, 1, 8))) == [1, 3]


def test_local_time_follows_daylight_saving(spark):
    utc = [dt.datetime(2024, 1, 15, 13), dt.datetime(2024, 7, 15, 13), dt.datetime(2024, 1, 15, 3),
           dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 11, 3, 7, 30)]
    df = spark.createDataFrame([(u,) for u in utc], "u timestamp_ntz")
    got = [r[0] for r in df.select(to_local_time(F.col("u"))).collect()]
    assert got == [dt.datetime(2024, 1, 15, 7), dt.datetime(2024, 7, 15, 8), dt.datetime(2024, 1, 14, 21),
                   dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30)]
    assert [local_wall_clock(u) for u in utc] == got


def test_bronze_is_latest_day_deduplicated_and_empty_staging_keeps_previous(spark):
    rows = [("c1", "A", dt.datetime(2024, 1, 2, 7)), ("c1", "A", dt.datetime(2024, 1, 2, 7, 35)),
            (None, None, dt.datetime(2024, 1, 2, 7)), (None, None, dt.datetime(2024, 1, 2, 7)),
            ("c1", "a", dt.datetime(2024, 1, 2, 7)), ("c2", "B", dt.datetime(2024, 1, 1, 7))]
    stage = spark.createDataFrame(rows, "id string, name string, loaded_at timestamp_ntz")
    got = {(r.id, r.name, r.loaded_at.minute) for r in refresh_bronze(stage, ["id", "name"]).collect()}
    assert got == {("c1", "A", 35), ("c1", "a", 0), (None, None, 0)}
    previous = spark.createDataFrame([("p", "P", dt.datetime(2023, 1, 1))], stage.schema)
    assert refresh_bronze(stage.limit(0), ["id", "name"], previous).count() == 1


def _scd(spark, rows):
    return spark.createDataFrame(rows, "surrogate_key bigint, customer_id string, customer_name string, "
                                       "date_of_birth date, start_time timestamp_ntz, end_time timestamp_ntz, "
                                       "current_flag_status string")


def test_whole_row_diff_applied_to_before_gives_after(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "k int, v string")
    diff = diff_multisets(before, after, ["k", "v"])
    deletes = diff.where("action = 'DELETE'").drop("action")
    inserts = diff.where("action = 'INSERT'").drop("action")
    rebuilt = before.exceptAll(deletes).unionByName(inserts)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_netted_change_log_equals_first_to_last_difference(spark):
    snaps = {1: {("a",), ("b",), (None,)}, 2: {("b",), ("c",)}, 3: {("a",), ("c",), (None,)}, 4: {("c",), ("d",)}}
    rows = [(day, v[0]) for day, vs in snaps.items() for v in vs] + [(2, "b")]
    df = spark.createDataFrame(rows, "day int, v string")
    got = {(r.v, r.net) for r in net_changes(df, ["v"], "day").collect()}
    first, last = snaps[1], snaps[4]
    expected = {(v[0], 1) for v in last - first} | {(v[0], -1) for v in first - last}
    assert got == expected


def test_hot_values_match_brute_force(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 12 + [(f"v{i}",) for i in range(700)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "c string")
    got = {(r.value, round(r.share, 6)) for r in hot_values(df, ["c"]).collect()}
    total = len(rows)
    assert got == {("hot", round(300 / total, 6)), ("warm", round(12 / total, 6))}
