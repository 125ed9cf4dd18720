"""Test tables, segment directories, event logs, exports and the shared checkpoint directory."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from roadpulse.schemas import SNAPSHOTS
from roadpulse.session import default_settings, shared_folder
from roadpulse.sources.catalog import CatalogLookup, load_tmc_catalog, read_catalog_csv
from roadpulse.sources.event_log import FolderLog, KafkaLog, open_log
from roadpulse.sources.exports import write_bulk_files
from roadpulse.sources.files import (
    SINGLE_WRITER,
    Folder,
    append_segment,
    read_files,
    spooled,
)
from roadpulse.sources.snapshots import read_flow_payloads
from roadpulse.sources.speed_index import (
    read_speed_index,
    read_speed_series,
    write_speed_index,
)
from roadpulse.sources.table import BatchId, ConcurrentWriteError, Table
from tests.builders import SERIES_SCHEMA, at, frame, samples, write_parquet_file
from tests.support import rows

SCHEMA = "value bigint, part string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, tmp_path / "table", SCHEMA, partition_by="part")


def inject_failure(df):
    return df.withColumn(
        "value", when(col("value") < 2, col("value")).otherwise(raise_error("stop"))
    )


def test_table_supports_append_and_overwrite(spark, open_table):
    assert rows(open_table().read()) == []
    open_table().append(frame(spark, SCHEMA, [(1, "a"), (2, "b")]))
    open_table().append(frame(spark, SCHEMA, [(3, "b")]))
    assert rows(open_table().read()) == [(1, "a"), (2, "b"), (3, "b")]
    open_table().replace_partitions(frame(spark, SCHEMA, [(4, "b"), (5, "c")]))
    assert rows(open_table().read()) == [(1, "a"), (4, "b"), (5, "c")]
    assert [Path(folder).name for folder in open_table().superseded()] == [
        "part=b",
        "part=b",
    ]
    open_table().replace(frame(spark, SCHEMA, []))
    assert rows(open_table().read()) == []


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, open_table):
    open_table().append(frame(spark, SCHEMA, [(1, "a"), (2, "a")]))
    snapshot_df = open_table().read()
    with pytest.raises(Exception, match="stop"):
        open_table().replace(inject_failure(snapshot_df))
    assert rows(open_table().read()) == [(1, "a"), (2, "a")]
    open_table().replace(frame(spark, SCHEMA, [(9, "a")]))
    assert rows(snapshot_df) == [(1, "a"), (2, "a")]


def test_concurrent_appends_and_overwrite_do_not_conflict(spark, open_table):
    open_table().append(frame(spark, SCHEMA, [(1, "a")]))
    overwrite_writer = open_table()
    append_writer = open_table()
    open_table().append(frame(spark, SCHEMA, [(2, "a")]))
    overwrite_writer.replace_partitions(frame(spark, SCHEMA, [(10, "a")]))
    append_writer.append(frame(spark, SCHEMA, [(3, "a")]))
    assert rows(open_table().read()) == [(2, "a"), (3, "a"), (10, "a")]


def test_stale_overwrite_raises_concurrent_write_error(spark, open_table):
    stale_writer = open_table()
    open_table().replace_partitions(frame(spark, SCHEMA, [(1, "a")]))
    open_table().append(frame(spark, SCHEMA, []))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace_partitions(frame(spark, SCHEMA, [(2, "a")]))
    assert rows(open_table().read()) == [(1, "a")]


def test_table_tracks_committed_batches_per_stream(spark, open_table):
    open_table().append(frame(spark, SCHEMA, []), BatchId("first", 3))
    open_table().replace(frame(spark, SCHEMA, []))
    batch_ids = [BatchId("first", 3), BatchId("first", 4), BatchId("second", 0)]
    assert [open_table().has(batch_id) for batch_id in batch_ids] == [
        True,
        False,
        False,
    ]


def test_concurrent_commits_are_not_lost(spark, tmp_path, monkeypatch):
    def write_without_spark(table, value):
        write_parquet_file(
            tmp_path / f"write_id={value}/part=a/0.parquet", "value bigint", [(value,)]
        )
        return [f"write_id={value}/part=a"]

    # Fast writes cause frequent commit conflicts between the two threads.
    monkeypatch.setattr(Table, "_write", write_without_spark)
    with ThreadPoolExecutor(2) as pool:
        list(
            pool.map(
                lambda value: Table(spark, tmp_path, SCHEMA, "part").append(value),
                range(120),
            )
        )
    assert rows(Table(spark, tmp_path, SCHEMA, "part").read(), "value") == list(
        zip(range(120))
    )


def test_store_without_atomic_create_requires_single_writer_setting(spark, tmp_path):
    session = spark.newSession()
    folder = Folder(session, tmp_path)
    folder._scheme = "s3a"
    with pytest.raises(OSError, match=SINGLE_WRITER):
        folder.claim("name", "")
    session.conf.set(SINGLE_WRITER, "true")
    folder.claim("name", "")
    with pytest.raises(FileExistsError):
        folder.claim("name", "")


def test_empty_batch_adds_no_files_and_version_lists_only_changes(
    spark, tmp_path, open_table
):
    open_table().append(frame(spark, SCHEMA, [(1, "a")]))
    paths_before = sorted(tmp_path.rglob("*"))
    open_table().append(frame(spark, SCHEMA, []), BatchId("stream", 1))
    assert sorted(tmp_path.rglob("*")) == paths_before
    open_table().append(frame(spark, SCHEMA, [(2, "b")]))
    assert "part=a" not in (tmp_path / "table/_versions/0000000002.json").read_text()


def test_read_speed_series_raises_or_warns_on_window_size_mismatch(spark, tmp_path):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "10:03", [1])), tmp_path, minutes=3
    )
    assert rows(read_speed_series(spark, tmp_path, minutes=3), "speed") == [(1,)]
    with pytest.raises(ValueError, match="no windows of 5 minutes, but 1 of 3 minutes"):
        read_speed_series(spark, tmp_path)
    write_speed_index(frame(spark, SERIES_SCHEMA, samples(1, "10:05", [2])), tmp_path)
    with pytest.warns(UserWarning, match="1 of 3 minutes"):
        assert rows(read_speed_series(spark, tmp_path), "speed") == [(2,)]


def test_catalog_lookup_is_cached_until_file_changes(spark, tmp_path):
    csv_path = tmp_path / "catalog.csv"
    csv_path.write_text("entry_id,tmc_code,lat,lon\n1,7,1.5,2.5\n")
    catalog = CatalogLookup(str(csv_path))
    assert catalog.current(spark) is catalog.current(spark)
    csv_path.write_text("entry_id,tmc_code,lat,lon\n1,7,1.5,2.5\n2,8,3.5,4.5\n")
    assert rows(catalog.current(spark), "tmc_code") == [(7,), (8,)]


def test_spooled_files_are_deleted_on_exit(spark):
    with spooled(frame(spark, SCHEMA, [(1, "a"), (2, "b")]), "part") as spooled_df:
        files = [Path(file.removeprefix("file:")) for file in spooled_df.inputFiles()]
        assert rows(spooled_df.filter("part = 'b'")) == [(2, "b")] and all(
            file.exists() for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_append_segment_is_atomic_and_idempotent(spark, tmp_path):
    df = frame(spark, SCHEMA, [(1, "a"), (2, "a")])
    with pytest.raises(Exception, match="stop"):
        append_segment(inject_failure(df.repartition(2)), tmp_path, "one")
    assert rows(read_files(spark, tmp_path, SCHEMA)) == []
    append_segment(df, tmp_path, "one")
    append_segment(df, tmp_path, "one")
    assert rows(read_files(spark, tmp_path, SCHEMA)) == [(1, "a"), (2, "a")]


def test_catalog_csv_quarantines_invalid_rows(spark, tmp_path):
    lines = [
        "entry_id,tmc_code,lat,lon",
        "1,7,1.5,2.5",
        "2,7,3.5,4.5",
        "3,7,95,0",
        "4,8,,1",
        "5,9,north,1",
        "6,,1,1",
    ]
    (tmp_path / "catalog.csv").write_text("\n".join(lines))
    read_catalog_csv(spark, tmp_path / "catalog.csv", quarantine=tmp_path / "invalid")
    assert rows(load_tmc_catalog(spark, tmp_path / "catalog.csv")) == [(7, 3.5, 4.5)]
    assert rows(
        read_files(spark, tmp_path / "invalid", "entry_id bigint, reason string")
    ) == [
        (3, "latitude out of range"),
        (4, "coordinate missing"),
        (5, "malformed line"),
        (6, "id or code missing"),
    ]


def test_reads_snapshots_from_raw_responses_and_json_lines(spark, tmp_path):
    response_body = '{\n "RWS": []\n}\n'
    (tmp_path / "raw/feed_id=12").mkdir(parents=True)
    (tmp_path / "raw/feed_id=12/0800.json").write_text(response_body)
    (tmp_path / "raw/0801.json").write_text("<html>")
    raw_df = read_flow_payloads(spark, tmp_path / "raw", "raw")
    assert rows(raw_df, "feed_id", "body") == [(0, "<html>"), (12, response_body)]
    assert raw_df.select("snapshot_id").distinct().count() == 2

    snapshots_df = frame(
        spark,
        SNAPSHOTS,
        [(1, 2, at("10:00"), response_body), (2, 2, at("10:01"), None)],
    )
    snapshots_df.write.json(str(tmp_path / "lines"))
    assert rows(read_flow_payloads(spark, tmp_path / "lines", "json")) == rows(
        snapshots_df
    )


def test_log_uri_resolves_to_folder_or_kafka_topic(spark):
    assert open_log("hdfs://cluster/logs/speed") == FolderLog(
        "hdfs://cluster/logs/speed"
    )
    kafka_log = open_log("kafka://a:9092,b:9092/speed?maxOffsetsPerTrigger=10")
    assert kafka_log == KafkaLog(
        "a:9092,b:9092", "speed", {"maxOffsetsPerTrigger": "10"}
    )
    with pytest.raises(ValueError):
        open_log("kafka://a:9092")
    records = [
        (0, 5, at("10:00"), b"x"),
        (1, 5, at("10:00"), b"y"),
        (0, 6, at("10:00"), b"z"),
    ]
    kafka_schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = kafka_log.as_messages(frame(spark, kafka_schema, records))
    assert [row.payload for row in messages_df.orderBy("message_id").collect()] == [
        b"x",
        b"y",
        b"z",
    ]


def test_index_time_range_bounds_are_inclusive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_speed_index(spark, tmp_path)
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "23:50", [1, 2, 3, 4])), tmp_path
    )
    assert rows(
        read_speed_index(spark, tmp_path, "2024-01-02T01:55+02:00", "2024-01-02"),
        "speed",
    ) == [(2,), (3,)]


def test_bulk_files_keep_each_action_with_its_document(spark, tmp_path):
    bulk_dir = tmp_path / "bulk"
    write_bulk_files(
        frame(spark, SERIES_SCHEMA, samples(-7, "10:05", range(7))),
        str(bulk_dir),
        documents_per_file=3,
    )
    files = [
        [json.loads(line) for line in file.read_text().splitlines()]
        for file in sorted(bulk_dir.glob("part-*"))
    ]
    assert sum(map(len, files)) == 14 and all(
        len(lines) in (2, 4, 6) for lines in files
    )
    assert files[0][:2] == [
        {"index": {"_id": "-7-1704103500000"}},
        {
            "tmc_code": -7,
            "location": "48.0,11.0",
            "speed": 0.0,
            "timestamp": "2024-01-01T10:05:00+0000",
        },
    ]
    assert (
        json.loads((bulk_dir / "mapping.json").read_text())["properties"].keys()
        == files[0][1].keys()
    )


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.roadpulse.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
        assert spark.conf.get("spark.roadpulse.example") == "on"
    assert spark.conf.get("spark.roadpulse.example", None) is None


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
