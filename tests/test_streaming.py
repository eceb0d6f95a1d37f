"""Structured Streaming: late data per output mode, restarts, replays and empty batches."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stormwatch.operators.alarms import decode_alarms, dedupe_records
from stormwatch.operators.impact import hourly_impact
from stormwatch.schemas import EVENTS_COLUMNS, IMPACT_COLUMNS, RECORD_SCHEMA
from stormwatch.sources.records import read_records
from stormwatch.sources.tables import ParquetTable, read_events_table
from stormwatch.streaming import monitor as mon
from stormwatch.streaming.sinks import EventsWriter, SnapshotWriter

BASE = dt.datetime(2026, 2, 23)


def _message(i, minutes, station="s1"):
    t = BASE + dt.timedelta(minutes=minutes)
    return json.dumps({"alarm_id": f"id-{i}", "station_id": station, "carrier": "A", "municipality": "M",
                       "state": "GV", "alarm_type": "POWER_LOSS", "event_time": t.isoformat(),
                       "rain_mm": 10.0, "duration_min": 30, "published_at": t.isoformat()})


def _write_file(spark, folder, name, rows, mtime):
    """One parquet file of records in ``folder``; ``rows`` are (offset, minutes, station).

    Broker time follows the offset (arrival order), not the event time, so an
    alarm published late carries a late broker time as a real topic would.
    """
    recs = [(off, 0, st.encode(), _message(off, minutes, st).encode(), "alarms",
             BASE + dt.timedelta(hours=12, seconds=off), 0) for off, minutes, st in rows]
    tmp = f"{folder}_tmp_{name}"
    spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dest = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(tmp, part), dest)
    os.utime(dest, (mtime, mtime))


LATE_FILES = [
    [(0, 10, "s1"), (1, 600, "s2")],
    [(2, 630, "s3"), (3, 600, "s4")],
    [(4, 20, "s5")],
]


@pytest.fixture
def late_topic(spark, work_dir):
    folder = f"{work_dir}/topic"
    for i, rows in enumerate(LATE_FILES):
        _write_file(spark, folder, f"f{i}", rows, 1_700_000_000 + 100 * i)
    return folder


def _counts(rows):
    return sorted(((r.window_start.hour, r.alarm_count) for r in rows))


def test_complete_mode_counts_late_alarms(spark, late_topic, work_dir):
    raw = read_records(spark, late_topic, stream=True, max_files_per_trigger=1)
    target = ParquetTable(f"{work_dir}/hourly")
    q = mon.emit(mon.impact_stream(raw, "complete", exact=True), "complete",
                 SnapshotWriter(target), f"{work_dir}/ck", None)
    mon.run_until_done([q])
    assert _counts(spark.read.parquet(target.path).collect()) == [(0, 2), (10, 3)]


def test_update_mode_drops_late_alarms(spark, late_topic, work_dir):
    raw = read_records(spark, late_topic, stream=True, max_files_per_trigger=1)
    log = ParquetTable(f"{work_dir}/log")
    mon.run_until_done([mon.run_impact_log(raw, "update", log, f"{work_dir}/ck")])
    rows = spark.read.parquet(log.path).collect()
    by_batch = sorted((r.batch_id, r.window_start.hour, r.alarm_count) for r in rows)
    assert by_batch == [(0, 0, 1), (0, 10, 1), (1, 10, 3)]


def test_append_mode_emits_closed_windows_once(spark, late_topic, work_dir):
    raw = read_records(spark, late_topic, stream=True, max_files_per_trigger=1)
    log = ParquetTable(f"{work_dir}/log")
    mon.run_until_done([mon.run_impact_log(raw, "append", log, f"{work_dir}/ck")])
    assert _counts(spark.read.parquet(log.path).collect()) == [(0, 1)]


def test_stream_equals_batch_after_restart(spark, work_dir):
    folder = f"{work_dir}/topic"
    files = [[(i * 10 + j, (i * 37 + j * 13) % 900, f"s{j % 4}") for j in range(10)] for i in range(3)]
    files[1].append(files[0][0])  # a copy of a record arrives again
    target = ParquetTable(f"{work_dir}/hourly")
    for i, rows in enumerate(files):
        _write_file(spark, folder, f"f{i}", rows, 1_700_000_000 + 100 * i)
        if i == 0:
            continue
        raw = read_records(spark, folder, stream=True, max_files_per_trigger=1)
        q = mon.emit(mon.impact_stream(raw, "complete", exact=True), "complete",
                     SnapshotWriter(target), f"{work_dir}/ck", None)
        mon.run_until_done([q])
    streamed = spark.read.parquet(target.path).select(*IMPACT_COLUMNS)
    batch = hourly_impact(decode_alarms(dedupe_records(read_records(spark, folder))), exact=True)
    key = ["window_start", "municipality", "state"]
    assert sorted(map(tuple, streamed.orderBy(*key).collect())) == sorted(map(tuple, batch.orderBy(*key).collect()))


def test_events_writer_replay_and_empty_batch(spark, work_dir):
    now = dt.datetime(2026, 3, 1)
    recs = [(i, 0, b"s1", _message(i % 3, i).encode(), "alarms", BASE + dt.timedelta(seconds=i), 0) for i in range(6)]
    recs.append((9, 0, b"s1", b"{bad", "alarms", BASE + dt.timedelta(seconds=9), 0))  # made-up broken record
    batch = decode_alarms(spark.createDataFrame(recs, RECORD_SCHEMA), keep=mon.DETAIL_KEEP)
    events = ParquetTable(f"{work_dir}/events")
    rejects = ParquetTable(f"{work_dir}/rejects")
    writer = EventsWriter(events, rejects, now)
    writer(batch.limit(0), 0)
    assert not os.path.exists(events.path)
    writer(batch, 1)
    first = sorted(map(tuple, read_events_table(spark, events).collect()))
    writer(batch, 1)
    assert sorted(map(tuple, read_events_table(spark, events).collect())) == first
    rows = {r.alarm_id: r for r in read_events_table(spark, events).collect()}
    assert set(rows) == {"id-0", "id-1", "id-2"}
    assert rows["id-0"].event_time == BASE  # earliest arrival of id-0 is offset 0
    assert spark.read.parquet(rejects.path).count() == 1
    assert read_events_table(spark, events).columns == EVENTS_COLUMNS


def test_monitor_runs_both_queries(spark, late_topic, work_dir):
    raw = read_records(spark, late_topic, stream=True)
    targets = mon.MonitorTargets(ParquetTable(f"{work_dir}/events"), ParquetTable(f"{work_dir}/hourly"),
                                 ParquetTable(f"{work_dir}/rej"), ParquetTable(f"{work_dir}/rejg"), f"{work_dir}/ck")
    mon.run_until_done(mon.run_monitor(raw, targets, every=None, exact=True))
    assert read_events_table(spark, targets.events).count() == 5
    hourly = spark.read.parquet(targets.hourly.path)
    assert hourly.agg(F.sum("alarm_count")).first()[0] == 5
    assert "updated_at" in hourly.columns


def test_monitor_remembers_ids_and_rejects_but_not_every_record(spark, work_dir):
    rows = [(k, k, "s1") for k in range(6)] + [(6, 6, "a station id that is too long")]
    for i in range(2):  # the second file delivers every record again
        _write_file(spark, f"{work_dir}/topic", f"f{i}", rows, 1_700_000_000 + 100 * i)
    raw = read_records(spark, f"{work_dir}/topic", stream=True, max_files_per_trigger=1)
    targets = mon.MonitorTargets(ParquetTable(f"{work_dir}/events"), ParquetTable(f"{work_dir}/hourly"),
                                 ParquetTable(f"{work_dir}/rej"), None, f"{work_dir}/ck")
    queries = mon.run_monitor(raw, targets, every=None, exact=True)
    mon.run_until_done(queries)
    detail, rejects, _ = [[op["numRowsTotal"] for op in q.recentProgress[-1]["stateOperators"]] for q in queries]
    assert detail == [6] and rejects == [1]
    assert spark.read.parquet(targets.events.path).count() == 6
    assert [r.record_offset for r in spark.read.parquet(targets.rejected_records.path).collect()] == [6]
    assert spark.read.parquet(targets.hourly.path).first().alarm_count == 7


def test_console_monitor_prints_alarms_and_sorted_aggregate(spark, late_topic, work_dir, capfd):
    raw = read_records(spark, late_topic, stream=True)
    keep = ParquetTable(f"{work_dir}/kept")
    queries = mon.run_console_monitor(raw, f"{work_dir}/ck", keep, every=None)
    mon.run_until_done(queries)
    out = capfd.readouterr().out
    # the detail query's progress shows every record
    assert sum(p["numInputRows"] for p in queries[0].recentProgress) == 5
    assert "-- batch 0" in out and "affected_stations" in out
    kept = spark.read.parquet(keep.path).orderBy("window", "municipality", "state").collect()
    assert [(r.window.start.hour, r.alarm_count) for r in kept] == [(0, 2), (10, 3)]


def test_console_events_bring_only_the_printed_alarms_to_the_driver(spark, work_dir, capfd):
    recs = [(i, 0, b"s1", _message(100 + i, i).encode(), "alarms", BASE, 0) for i in range(40)]
    spark.createDataFrame(recs, RECORD_SCHEMA).repartition(4).write.parquet(f"{work_dir}/topic")
    raw = read_records(spark, f"{work_dir}/topic", stream=True)
    query = mon.console_events(mon.decoded_stream(raw).drop("msg_value"), f"{work_dir}/ck", 10, None)
    mon.run_until_done([query])
    out = capfd.readouterr().out
    assert [i for i in range(40) if f"id-{100 + i}" in out] == list(range(10))
    # the console sink sends every row to the driver, whatever it prints
    assert "Console" not in query.lastProgress["sink"]["description"]


def test_first_arrival_state_across_batches_and_restart(spark, work_dir):
    folder = f"{work_dir}/topic"
    # id-0 arrives in the first file and again (a retry) in the third
    files = [[(0, 10, "s1"), (1, 20, "s2")], [(2, 30, "s3")], [(3, 40, "s4"), (0, 10, "s1")]]
    for i, rows in enumerate(files):
        recs = [(off + 10 * i, 0, st.encode(), _message(off, minutes, st).encode(), "alarms",
                 BASE + dt.timedelta(hours=12, seconds=10 * i + off), 0) for off, minutes, st in rows]
        tmp = f"{folder}_tmp_{i}"
        spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"f{i}.parquet"))
        os.utime(os.path.join(folder, f"f{i}.parquet"), (1_700_000_000 + 100 * i,) * 2)
        if i == 0:
            continue  # restart after the second and the third file
        raw = read_records(spark, folder, stream=True, max_files_per_trigger=1)
        events = ParquetTable(f"{work_dir}/events")
        q = mon.append_events(mon.decoded_stream(raw), events, f"{work_dir}/ck", None, dt.datetime(2026, 3, 1))
        mon.run_until_done([q])
    table = read_events_table(spark, events).collect()
    assert sorted(r.alarm_id for r in table) == ["id-0", "id-1", "id-2", "id-3"]
    first = [r for r in table if r.alarm_id == "id-0"][0]
    assert first.station_id == "s1" and first.event_time == BASE + dt.timedelta(minutes=10)


def test_new_events_writer_replay(spark, work_dir):
    from stormwatch.streaming.sinks import NewEventsWriter

    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = spark.createDataFrame([
        ("a", ("s1", "M", "GV"), t0, t0), ("b", ("s2", "M", "GV"), t0, t1),
    ], "alarm_id string, _first struct<station_id:string,municipality:string,state:string>, "
       "_first_batch timestamp, _last_batch timestamp")
    rows = rows.withColumn("_first", F.struct(
        F.col("_first.station_id").alias("station_id"), F.lit(None).cast("string").alias("carrier"),
        F.col("_first.municipality").alias("municipality"), F.col("_first.state").alias("state"),
        F.lit("POWER_LOSS").alias("alarm_type"), F.lit(t0).cast("timestamp").alias("event_time"),
        F.lit(None).cast("timestamp").alias("estimated_end"), F.lit(1.0).alias("rain_mm"),
        F.lit(10).alias("duration_min"), F.lit(None).cast("timestamp").alias("published_at"),
        F.col("_first_batch").alias("_batch_time")))
    events = ParquetTable(f"{work_dir}/events")
    writer = NewEventsWriter(events, t1)
    writer(rows, 7)
    writer(rows, 7)
    table = read_events_table(spark, events).collect()
    assert [r.alarm_id for r in table] == ["a"]   # 'b' was seen in an earlier batch


def test_events_of_a_date_are_gathered_before_they_are_written(spark, work_dir):
    recs = [(i, 0, b"s1", _message(i, i).encode(), "alarms", BASE, 0) for i in range(64)]
    spark.createDataFrame(recs, RECORD_SCHEMA).write.parquet(f"{work_dir}/topic")
    events = ParquetTable(f"{work_dir}/events")
    raw = read_records(spark, f"{work_dir}/topic", stream=True)
    mon.run_until_done([mon.append_events(mon.decoded_stream(raw), events, f"{work_dir}/ck", None)])
    assert read_events_table(spark, events).count() == 64
    dates = [d for d in os.listdir(events.path) if d.startswith("event_date=")]
    files = [f for _, _, names in os.walk(events.path) for f in names if f.endswith(".parquet")]
    assert len(files) <= len(dates) * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
