"""The change feed and the replay of silver against plain Python over the staged loads."""

import datetime as dt

import pytest

from sparkelt.functions.timefns import OPEN_END, local_wall_clock
from sparkelt.plans import as_written, change_feed, daily
from sparkelt.plans.change_feed import FEED_COLUMNS, FEED_TABLES
from sparkelt.plans.common import Job


def bronze_days(spark, tables_dir):
    """Each load day with the set of distinct records that every bronze table then held."""
    loads = {}
    for spec in FEED_TABLES:
        loads[spec.entity] = {}
        for row in spark.read.parquet(f"{tables_dir}/{spec.stage_table}.parquet").collect():
            if row.loaded_at is not None:
                loads[spec.entity].setdefault(row.loaded_at.date(), {}).setdefault(
                    tuple(row[c] for c in spec.names), []).append(row.loaded_at)
    held, out = {spec.entity: {} for spec in FEED_TABLES}, []
    for day in sorted(set().union(*loads.values())):
        held = {e: {r: max(t) for r, t in loads[e][day].items()} if day in loads[e] else held[e] for e in held}
        known = {r[0] for r in held["customers"]}
        if day in loads["sales"] and None not in known:
            held["sales"] = {r: t for r, t in held["sales"].items() if r[2] is None or r[2] in known}
        out.append((day, held))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_reader_gets_its_net_changes_once(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    days, expected = bronze_days(spark, tables_dir), set()
    for reader in ("daily", "late"):
        seen = days[0][1]
        for number, (day, now) in enumerate(days[1:], start=1):
            if reader == "late" and number % 3 and number < len(days) - 1:
                continue
            for spec in FEED_TABLES:
                before, after = set(seen[spec.entity]), set(now[spec.entity])
                for action, rows in (("DELETE", before - after), ("INSERT", after - before)):
                    for row in rows:
                        values = dict(zip(spec.names, row))
                        expected.add((reader, day, f"{spec.entity}_bronze", action, *[values.get(c) for c in FEED_COLUMNS]))
            seen = now
    got = [tuple(r) for r in change_feed.bronze_change_feed(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_replayed_customers_equal_a_plain_replay(spark, small_dir):
    versions = {}
    for day, bronze in bronze_days(spark, small_dir):
        now = local_wall_clock(dt.datetime.combine(day, dt.time(13)))
        best = {}
        for (customer, name, birth), loaded in bronze["customers"].items():
            rank = (-loaded.timestamp(), name is None, name or "")
            best[customer, birth] = min(best.get((customer, birth), (rank, name)), (rank, name), key=lambda v: v[0])
        for key, (name, start, end, flag) in versions.items():
            if flag == "True" and key not in best:
                versions[key] = (name, start, now, "False")
        for key, (_, name) in best.items():
            if key not in versions:
                versions[key] = (name, now, OPEN_END, "True")
            elif versions[key][3] == "False":
                versions[key] = (versions[key][0], now, OPEN_END, "True")
    rows = daily.replay_silver_from_staging(spark, small_dir).collect()
    got = {(r.customer_id, r.date_of_birth): (r.customer_name, r.start_time, r.end_time, r.current_flag_status) for r in rows}
    assert len(got) == len(rows) and got == versions


def test_each_days_bronze_is_computed_once(spark, small_dir):
    job = Job(spark, small_dir)
    for _, bronze in daily.bronze_by_day(job, {spec.entity: job.table(spec.stage_table) for spec in FEED_TABLES}):
        assert all("/replayed_bronze/" in file for table in bronze.values() for file in table.inputFiles())


def test_change_log_compares_stored_tables(spark, small_dir, monkeypatch):
    compared, append = [], change_feed.ChangeFeed.append
    monkeypatch.setattr(change_feed.ChangeFeed, "append", lambda feed, before, after, tag: compared.extend(
        [*before.values(), *after.values()]) or append(feed, before, after, tag))
    change_feed.bronze_change_feed(spark, small_dir)
    assert compared and all("/replayed_bronze/" in file for table in compared for file in table.inputFiles())


def test_literal_replay_opens_one_load_day_at_a_time(spark, small_dir, monkeypatch):
    opened, insert = [], as_written.literal_bronze_insert
    monkeypatch.setattr(as_written, "literal_bronze_insert", lambda stage, *args, **options: opened.append(
        {file.split("load_day=")[-1].split("/")[0] for file in stage.inputFiles()}) or insert(stage, *args, **options))
    as_written.replay_bronze_as_written(spark, small_dir)
    assert len(opened) > 2 and all(len(days) == 1 for days in opened) and len(set.union(*opened)) > 1
