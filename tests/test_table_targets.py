"""Tables under other column names, versioned replacement, compaction and keyed database merges."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from stormwatch.plans import streams
from stormwatch.schemas import EVENTS_COLUMNS, LEGACY_FIELD_NAMES
from stormwatch.sources import tables
from stormwatch.sources.records import RECORD_COLUMNS
from stormwatch.sources.tables import JdbcTable, ParquetTable, VersionedTable, read_events_table, read_table
from stormwatch.streaming import monitor as mon
from stormwatch.streaming.sinks import SnapshotWriter
from tests.test_split_topics import START, _records, _stream

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _portuguese_records(spark, rows):
    """Made-up alarms in the existing format: (offset, alarm id, station, hour, rain)."""
    out = []
    for offset, alarm, station, hour, rain in rows:
        value = json.dumps({
            "id_alarme": alarm, "numero_estacao": station, "prestadora": "C", "municipio": "SÃO JOSÉ", "uf": "GV",
            "tipo_alarme": "FALTA_ENERGIA", "timestamp_evento": f"2026-02-21T{hour:02d}:10:00-03:00",
            "chuva_mm_no_momento": rain, "duracao_estimada_minutos": 45, "timestamp_publicacao": "2026-02-21T20:00:00",
        }, ensure_ascii=False)
        out.append((offset, 0, station.encode(), value.encode(), "alarmes", START + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(out, "record_offset long, topic_partition int, msg_key binary, msg_value binary, "
                                      "topic string, msg_timestamp timestamp, timestamp_type int").select(RECORD_COLUMNS)


def test_existing_topic_across_a_restart(spark, work_dir):
    parts = [[(0, "a", "s1", 7, 10.0), (1, "b", "s2", 7, 30.0)], [(2, "a", "s1", 7, 10.0), (3, "c", "s1", 7, 20.0)], [(4, None, "s9", 8, 1.0)]]
    for part in parts[:1]:
        _portuguese_records(spark, part).coalesce(1).write.mode("append").parquet(f"{work_dir}/topic")
    streams.monitor_existing_topic(spark, f"{work_dir}/topic", f"{work_dir}/monitor")
    for part in parts[1:]:
        _portuguese_records(spark, part).coalesce(1).write.mode("append").parquet(f"{work_dir}/topic")
    found = streams.monitor_existing_topic(spark, f"{work_dir}/topic", f"{work_dir}/monitor", max_files_per_trigger=1)
    row = found.where("total_alarmes > 0").collect()
    assert [(r.janela_inicio.hour, r.municipio, r.uf, r.erbs_afetadas, r.total_alarmes, r.chuva_maxima_mm) for r in row] == [(10, "SÃO JOSÉ", "GV", 2, 4, 30.0)]
    stored = spark.read.parquet(f"{work_dir}/monitor/events")
    assert set(stored.columns) == {LEGACY_FIELD_NAMES[c] for c in EVENTS_COLUMNS} | {"event_date", "batch_id"}
    assert sorted(r.id_alarme for r in stored.collect()) == ["a", "b", "c"]
    assert spark.read.parquet(f"{work_dir}/monitor/rejected_records").count() == 1


def test_readers_never_meet_an_empty_table(spark, work_dir, monkeypatch):
    table = VersionedTable(f"{work_dir}/t", {"id": "codigo"})
    assert not tables.table_exists(spark, table)
    tables.replace_rows(spark.range(3), table)
    before = read_table(spark, table)

    # A replacement that stops after its rows are written, but before it is named, changes nothing.
    monkeypatch.setattr(tables, "_hadoop", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    monkeypatch.setattr(tables, "current_version", lambda *_: None)
    with pytest.raises(RuntimeError):
        tables.replace_rows(spark.range(9), table)
    monkeypatch.undo()
    assert read_table(spark, table).count() == 3

    tables.replace_rows(spark.range(5), table)
    assert before.count() == 3 and read_table(spark, table).count() == 5
    assert read_table(spark, table).columns == ["id"]
    assert read_table(spark, VersionedTable(table.path)).columns == ["codigo"]


def test_snapshots_keep_only_the_last_versions(spark, work_dir):
    table = VersionedTable(f"{work_dir}/hourly")
    writer = SnapshotWriter(table)
    rows = spark.createDataFrame([(START, START, "M", "GV", 1, 1, 2.0, 3.0)], streams._IMPACT_SCHEMA)
    for batch in range(5):
        writer(rows.withColumn("alarm_count", F.lit(batch).cast("long")), batch)
    _, fs = tables._hadoop(spark, table.path)
    assert len(fs.listStatus(tables._hadoop(spark, f"{table.path}/versions")[0])) == SnapshotWriter.KEPT_VERSIONS
    assert read_table(spark, table).first().alarm_count == 4


def _append_in_batches(spark, work_dir, target, rows):
    for row in rows:
        _records(spark, [row]).write.mode("append").parquet(f"{work_dir}/topic")
        stream = mon.decoded_stream(_stream(spark, f"{work_dir}/topic"))
        mon.run_until_done([mon.append_events(stream, target, f"{work_dir}/checkpoint", None)])


def test_compaction_changes_no_row(spark, work_dir):
    events = ParquetTable(f"{work_dir}/events")
    tables.compact_events(spark, events)
    _append_in_batches(spark, work_dir, events, [(0, 5, 9, "same", "late"), (0, 6, 10, "other", "x"), (1, 1, 2, "same", "early")])
    before = sorted(read_events_table(spark, events).collect())
    tables.compact_events(spark, events)
    assert read_table(spark, tables._compacted(events)).count() == 2
    assert sorted(read_events_table(spark, events).collect()) == before
    _append_in_batches(spark, work_dir, events, [(1, 0, 1, "same", "earliest"), (0, 7, 11, "new", "y")])
    tables.compact_events(spark, events)
    assert {(r.alarm_id, r.station_id) for r in read_events_table(spark, events).collect()} == {("same", "earliest"), ("other", "x"), ("new", "y")}


@pytest.mark.parametrize("names", [{}, LEGACY_FIELD_NAMES])
def test_an_earlier_record_in_a_later_batch_wins_in_a_database(spark, work_dir, names, monkeypatch):
    monkeypatch.setattr("stormwatch.streaming.sinks.append_new", None)  # stored ids are not read
    events = JdbcTable(f"jdbc:derby:memory:sw{uuid.uuid4().hex[:8]};create=true", "EVENTS", DERBY, names=names)
    _append_in_batches(spark, work_dir, events, [(0, 5, 9, "same", "late"), (1, 1, 2, "same", "early"), (0, 6, 12, "same", "last"), (0, 7, 13, "new", "z")])
    assert {(r.alarm_id, r.station_id) for r in read_events_table(spark, events).collect()} == {("same", "early"), ("new", "z")}
