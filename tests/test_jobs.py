"""Tests for batch jobs: which data they modify, which they preserve, and how they behave on reruns."""

import pytest

from roadpulse.jobs import catalog as catalog_jobs
from roadpulse.jobs.index import (
    backfill_index,
    compact_index,
    import_documents,
    repair_index,
    replay_log,
)
from roadpulse.jobs.log import (
    archive_log,
    get_archive_tables,
    ingest_until_fault,
    read_archive,
)
from roadpulse.operators.events import decode_events
from roadpulse.schemas import CATALOG_EDITS, MESSAGES, RAW_DOCUMENTS, SNAPSHOTS
from roadpulse.sources.catalog import load_tmc_catalog
from roadpulse.sources.event_log import read_event_log
from roadpulse.sources.files import read_files
from roadpulse.sources.speed_index import read_speed_index, write_speed_index
from tests.builders import (
    SERIES_SCHEMA,
    at,
    body,
    documents,
    event,
    frame,
    item,
    message,
    make_roadway,
    samples,
    write_parquet_file,
)
from tests.support import rows

TIME = "2024-01-01T10:01:00Z"


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


def list_partition_files(spark, index_path: str, date: str) -> list[str]:
    return [
        file
        for file in read_speed_index(spark, index_path).inputFiles()
        if f"index_date={date}" in file
    ]


def test_import_quarantines_malformed_documents_and_is_idempotent(
    spark, tmp_path, path
):
    raw_docs = [
        (1, 1, "1.0,2.0", 5.0, TIME),
        (2, 1, "1.0, 2.0", 5.0, TIME),
        (3, 1, "1.0,2.0", 5.0, "today"),
    ]
    for batch in (raw_docs, raw_docs[::-1]):
        raw_path = write_parquet_file(tmp_path / "raw.parquet", RAW_DOCUMENTS, batch)
        import_documents(spark, raw_path, path("index"), path("aside"))
    assert rows(read_speed_index(spark, path("index")), "doc_id", "lat", "lon") == [
        (1, 1.0, 2.0)
    ]
    assert rows(read_files(spark, path("aside"), "doc_id bigint, reason string")) == [
        (2, "location unreadable"),
        (3, "timestamp unreadable"),
    ]


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, path
):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "23:55", [11, 22])), path("index")
    )
    files_before = list_partition_files(spark, path("index"), "2024-01-02")
    snapshots = [
        (1, 1, at("2024-02-01"), body(make_roadway("m", TIME, item(27944, 30, 50)))),
        (2, 1, at("10:02"), None),
    ]
    archive_path = write_parquet_file(
        tmp_path / "archive.parquet", SNAPSHOTS, snapshots
    )
    for _ in range(2):
        backfill_index(spark, archive_path, None, path("index"), path("faults"))
        assert rows(read_speed_index(spark, path("index")), "tmc_code", "speed") == [
            (1, 22),
            (27944, 40),
        ]
    assert (
        list_partition_files(spark, path("index"), "2024-01-02") == files_before != []
    )
    assert rows(
        read_files(spark, path("faults"), "snapshot_id bigint, field string")
    ) == [(2, "RWS")]


def test_backfill_ignores_stale_readings_outside_requested_dates(spark, tmp_path, path):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "2023-12-31 10:00", [11])), path("index")
    )
    payload = body(
        make_roadway("m", TIME, item(27944, 30)),
        make_roadway("stale", "2023-12-31T08:00:00Z", item(27944, 50)),
    )
    archive_path = write_parquet_file(
        tmp_path / "archive.parquet", SNAPSHOTS, [(1, 1, at("10:02"), payload)]
    )
    backfill_index(
        spark, archive_path, None, path("index"), path("faults"), dates=["2024-01-01"]
    )
    assert rows(read_speed_index(spark, path("index")), "speed") == [(11,), (30,)]


def test_repair_preserves_hourly_rollups(spark, tmp_path, path):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "10:55", [10, 20, 30])), path("index")
    )
    compact_index(spark, path("index"), "2024-01-01 11:00")
    log_path = write_parquet_file(
        tmp_path / "log.parquet",
        MESSAGES,
        map(message, [event(1, "10:56", 70), event(2, "11:01", 60)]),
    )
    repair_index(spark, log_path, path("index"), path("corrupt"))
    assert rows(read_speed_index(spark, path("index")), "speed", "n_samples") == [
        (15, 2),
        (60, 1),
    ]


def test_repair_after_compaction_stores_or_quarantines_each_window_once(
    spark, tmp_path, path
):
    write_speed_index(
        frame(
            spark, SERIES_SCHEMA, samples(1, "10:55", [10]) + samples(1, "23:30", [20])
        ),
        path("index"),
    )
    compact_index(spark, path("index"), "2024-01-03")
    events = [
        event(1, "10:01", 30),
        event(2, "23:01", 40),
        event(3, "08:01", 50),
        event(4, "10:01", 60, code=2),
    ]
    log_path = write_parquet_file(
        tmp_path / "log.parquet",
        MESSAGES,
        [*map(message, events), (5, 0, 5, at("12:00"), None)],
    )
    for _ in range(2):
        repair_index(spark, log_path, path("index"), path("aside"))
        assert rows(read_speed_index(spark, path("index")), "speed") == [
            (10,),
            (20,),
            (50,),
            (60,),
        ]
        assert rows(read_files(spark, path("aside/windows"), "speed double")) == [
            (30,),
            (40,),
        ]
        assert rows(read_files(spark, path("aside/messages"), "reason string")) == [
            ("no payload",)
        ]


def test_repair_with_shorter_windows_does_not_treat_documents_as_rollups(
    spark, tmp_path, path
):
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "10:05", [10, 20, 30])), path("index")
    )
    log_path = write_parquet_file(
        tmp_path / "log.parquet",
        MESSAGES,
        map(message, [event(1, "10:01", 70), event(2, "10:13", 60)]),
    )
    repair_index(spark, log_path, path("index"), path("aside"), minutes=3)
    repaired = rows(read_speed_index(spark, path("index")), "speed", "outcome")
    assert repaired == [(10, "kept"), (20, "kept"), (60, "replaced"), (70, "inserted")]


def test_repair_upserts_by_code_and_window_and_is_safe_to_rerun(spark, tmp_path, path):
    existing_samples = samples(1, "10:05", [11, 22]) * 2 + samples(
        1, "2024-01-05 10:05", [33]
    )
    write_speed_index(frame(spark, SERIES_SCHEMA, existing_samples), path("index"))
    files_before = list_partition_files(spark, path("index"), "2024-01-05")
    log_path = write_parquet_file(
        tmp_path / "log.parquet",
        MESSAGES,
        map(message, [event(1, "11:00", 70), event(2, "10:01", 60)]),
    )
    repair_index(spark, log_path, path("index"), path("corrupt"))
    repaired = rows(read_speed_index(spark, path("index")), "speed", "outcome")
    assert repaired == [
        (22, "kept"),
        (22, "kept"),
        (33, "kept"),
        (60, "replaced"),
        (70, "inserted"),
    ]
    repair_index(spark, log_path, path("index"), path("corrupt"))
    assert rows(read_speed_index(spark, path("index")), "speed") == [
        row[:1] for row in repaired
    ]
    assert (
        list_partition_files(spark, path("index"), "2024-01-05") == files_before != []
    )
    with pytest.raises(FileExistsError):
        replay_log(spark, log_path, path("index"))


def test_repeated_compaction_preserves_means(spark, tmp_path, path):
    raw_path = write_parquet_file(
        tmp_path / "raw.parquet",
        RAW_DOCUMENTS,
        documents(samples(1, "22:50", [10, 20, 99, 40, 60])),
    )
    import_documents(spark, raw_path, path("index"), path("aside"))
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "23:00", [30])), path("index")
    )
    with pytest.raises(ValueError):
        compact_index(spark, path("index"), "2024-01-01 23:30")

    def compact_and_read(hourly_until):
        compact_index(spark, path("index"), hourly_until)
        return rows(
            read_speed_index(spark, path("index")),
            "window_end",
            "span_minutes",
            "n_samples",
            "speed",
        )

    first_hour = ("2024-01-01 23:00:00", 60, 3, 20.0)
    recent_windows = [
        ("2024-01-01 23:05:00", 5, 1, 40),
        ("2024-01-01 23:10:00", 5, 1, 60),
    ]
    assert compact_and_read("2024-01-01 23:00") == [first_hour, *recent_windows]
    assert compact_and_read("2024-01-03") == [
        first_hour,
        ("2024-01-02 00:00:00", 60, 2, 50.0),
    ]
    assert compact_and_read("2024-01-01") == [
        first_hour,
        ("2024-01-02 00:00:00", 60, 2, 50.0),
    ]


def test_compaction_skips_partitions_before_since_date(spark, path):
    duplicated_samples = (
        samples(1, "10:05", [1]) * 2 + samples(1, "2024-01-02 23:55", [2]) * 2
    )
    write_speed_index(frame(spark, SERIES_SCHEMA, duplicated_samples), path("index"))
    compact_index(spark, path("index"), hourly_until="2024-02-01", since="2024-01-02")
    assert rows(read_speed_index(spark, path("index")), "speed", "span_minutes") == [
        (1, 5),
        (1, 5),
        (2, 60),
    ]


def test_archive_rerun_adds_only_new_messages(spark, tmp_path, path):
    first_batch = [message(event(1, "10:00", 10)), (2, 4, 17, at("12:00"), b"\x01")]
    write_parquet_file(tmp_path / "log/0.parquet", MESSAGES, first_batch)
    archive_log(spark, path("log"), path("archive"), path("corrupt"))
    write_parquet_file(
        tmp_path / "log/0.parquet",
        MESSAGES,
        [*first_batch, message(event(0, "2023-12-31 23:59", 20))],
    )
    archive_log(
        spark, path("log"), path("archive"), path("corrupt"), since=at("12:00:01")
    )
    assert read_archive(spark, path("archive"), path("corrupt")).count() == 2
    archive_log(spark, path("log"), path("archive"), path("corrupt"))
    archived_df = read_archive(spark, path("archive"), path("corrupt"))
    assert rows(archived_df, "message_id", "is_corrupt", "speed") == [
        (0, False, 20),
        (1, False, 10),
        (2, True, None),
    ]
    _, quarantine_table = get_archive_tables(spark, path("archive"), path("corrupt"))
    assert rows(quarantine_table.read(), "log_partition", "log_offset", "payload") == [
        (4, 17, b"\x01")
    ]


def test_feed_stops_permanently_at_first_fault_while_other_feeds_continue(
    spark, tmp_path, path
):
    snapshots = [
        (
            9,
            1,
            at("10:01"),
            body(make_roadway("m", TIME, item(27944, 1), item(5, "fast"))),
        ),
        (2, 1, at("10:02"), body(make_roadway("m", TIME, item(27944, 2, "fast", 3)))),
        (3, 1, at("10:02"), None),
        (4, 1, at("10:03"), body(make_roadway("m", TIME, item(27944, 4)))),
        (5, 2, at("10:03"), body(make_roadway("m", TIME, item(27944, 5)))),
    ]
    archive_path = write_parquet_file(
        tmp_path / "archive.parquet", SNAPSHOTS, snapshots
    )
    for _ in range(2):
        report_df = ingest_until_fault(
            spark, archive_path, None, path("log"), path("stops")
        )
    assert rows(report_df, "feed_id", "stopped_snapshot_id", "n_events") == [
        (1, 2, 2),
        (2, None, 1),
    ]
    assert rows(decode_events(read_event_log(spark, path("log"))), "speed") == [
        (1,),
        (2,),
        (5,),
    ]
    assert rows(
        read_files(
            spark, path("stops"), "feed_id bigint, snapshot_id bigint, field string"
        )
    ) == [(1, 2, "SP")]


def test_merging_catalog_edits_is_idempotent(spark, tmp_path, path):
    edits = [
        (1, at("11:00"), 27944, 1.0, 1.0),
        (2, at("10:00"), 27944, 2.0, 2.0),
        (3, at("12:00"), 27944, 99.0, 0.0),
    ]
    edits_path = write_parquet_file(
        tmp_path / "edits.parquet",
        CATALOG_EDITS,
        [*edits * 2, (4, at("10:00"), 5, 3.0, 3.0)],
    )
    catalog_jobs.store_catalog(spark, None, path("catalog"))
    for _ in range(2):
        catalog_jobs.apply_catalog_edits(
            spark, edits_path, path("catalog"), path("rejected")
        )
        points = rows(load_tmc_catalog(spark, path("catalog")))
        assert points[:2] == [(5, 3.0, 3.0), (27944, 1.0, 1.0)] and len(points) == 6
    assert rows(
        read_files(spark, path("rejected"), "edit_id bigint, reason string")
    ) == [(3, "latitude out of range")]


def test_recovered_events_are_written_exactly_once_after_failure(
    spark, tmp_path, path, monkeypatch
):
    payload = body(make_roadway("m", TIME, item(27944, 1), item(5, 2, 2), item(6, 3)))
    archive_path = write_parquet_file(
        tmp_path / "archive.parquet", SNAPSHOTS, [(1, 1, at("10:01"), payload)]
    )

    def recover(*codes):
        edits_path = write_parquet_file(
            tmp_path / "edits.parquet",
            CATALOG_EDITS,
            [(c, at("11:00"), c, 1.0, 1.0) for c in codes],
        )
        catalog_jobs.recover_added_locations(
            spark, archive_path, None, edits_path, path("log"), path("ledger")
        )
        return [
            speed
            for (speed,) in rows(
                decode_events(read_event_log(spark, path("log"))), "speed"
            )
        ]

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog_jobs, "write_event_log", raise_connection_error)
        recover(5, 27944)
    assert recover(5, 27944) == [2, 2]
    assert recover(5, 27944) == [2, 2]
    assert recover(5, 6) == [2, 2, 3]
