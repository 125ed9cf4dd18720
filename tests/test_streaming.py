"""Streaming tests that deliver input incrementally and restart from the checkpoint between steps."""

import time
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.jobs.index import replay_log
from roadpulse.operators.events import decode_events
from roadpulse.plans.feed.queries import ingest_in_poll_order
from roadpulse.plans.live import queries
from roadpulse.plans.registry import expected_sql
from roadpulse.schemas import EVENTS, MESSAGES, SNAPSHOTS
from roadpulse.sources.data_folder import DataFolder
from roadpulse.sources.event_log import FolderLog, read_event_log, write_event_log
from roadpulse.sources.exports import read_bulk_files
from roadpulse.sources.files import append_segment, read_files
from roadpulse.sources.speed_index import index_table
from roadpulse.sources.table import Table
from roadpulse.streaming import alerts, tables, views
from roadpulse.streaming.aggregate import AggregateJob
from roadpulse.streaming.catch_up import CatchUpJob
from roadpulse.streaming.ingest import IngestJob
from roadpulse.streaming.runner import Run, append_to_files, await_streams
from roadpulse.streaming.watch import APPEND_CONSUMERS, start_log_consumer
from tests.builders import (
    OUT_OF_ORDER_EVENTS,
    at,
    body,
    event,
    frame,
    item,
    message,
    ms,
    make_roadway,
    write_data_folder,
    write_parquet_file,
)
from tests.support import (
    assert_matches_sql,
    rows,
    require_sample_data_dir,
    collect_stage_metrics,
)


def delete_last_commits(checkpoint_dir: Path) -> None:
    """Simulate each stream crashing after writing its last micro-batch but before committing it."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def fail_to_store(table, new_rows, batch) -> None:
    if new_rows.count():
        raise ConnectionError


def write_snapshot_file(
    folder: Path, snapshot_id: int, time_of_day: str, *items
) -> None:
    snapshot_body = body(make_roadway("m", f"2024-01-01T{time_of_day}:00Z", *items))
    write_parquet_file(
        folder / f"{snapshot_id}.parquet",
        SNAPSHOTS,
        [(snapshot_id, 1, at(time_of_day), snapshot_body)],
    )


def read_logged_speeds(spark, log_path: str) -> list[float]:
    return [
        speed
        for (speed,) in rows(decode_events(read_event_log(spark, log_path)), "speed")
    ]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes input events, starts a stream from its checkpoint and waits for it to finish."""

    def write_and_process(start_stream, events) -> None:
        if events:
            write_parquet_file(
                tmp_path / f"inbox/{events[0][0]}.parquet", EVENTS, events
            )
        stream_df = read_files(spark, tmp_path / "inbox", EVENTS, streaming=True)
        await_streams(
            [
                start_stream(
                    stream_df, str(tmp_path / "out"), Run(str(tmp_path / "checkpoint"))
                )
            ]
        )

    return write_and_process


@pytest.fixture
def emitted(spark, tmp_path, feed):
    """Return a helper that streams events through a view or alert and collects all rows emitted so far."""

    def process_and_collect(transform, *events) -> list[tuple]:
        feed(
            lambda stream_df, path, run: append_to_files(
                transform(stream_df), path, run
            ),
            events,
        )
        return rows(spark.read.parquet(str(tmp_path / "out")))

    return process_and_collect


def test_ingest_resumes_without_lost_or_duplicate_messages(spark, tmp_path):
    job = IngestJob(
        str(tmp_path / "landing"), None, str(tmp_path / "log"), str(tmp_path / "faults")
    )
    run = Run(str(tmp_path / "checkpoint"))
    write_snapshot_file(
        tmp_path / "landing", 1, "10:01", item(27944, 30, "fast"), item(1, 99)
    )
    await_streams(job.start(spark, run))
    delete_last_commits(tmp_path / "checkpoint")
    write_snapshot_file(
        tmp_path / "landing", 2, "10:02", item(27944, 30), item(27945, 40)
    )
    await_streams(job.start(spark, run))
    assert read_logged_speeds(spark, job.log) == [30, 30, 40]
    assert rows(
        read_files(spark, job.quarantine, "snapshot_id bigint, reason string")
    ) == [(1, "$.RWS[0].RW[0].FIS[0].FI[0].CF[1] has no usable SP")]


@pytest.mark.parametrize("session, n_files", [("spark", 1), ("large_spark", 7)])
def test_log_preserves_poll_order_so_replay_drops_no_events(
    request, tmp_path, session, n_files
):
    spark = request.getfixturevalue(session)
    job = IngestJob(str(tmp_path / "landing"), None, str(tmp_path / "log"))
    poll_times = [at(f"10:{minute:02d}") for minute in range(60)]
    polls = [
        (-n, 1, ts, body(make_roadway("m", ts.isoformat(), item(27944, n))))
        for n, ts in enumerate(poll_times)
    ]
    for batch_idx, batch in enumerate((polls[:30], polls[30:])):
        for file_idx in range(n_files):
            write_parquet_file(
                tmp_path / f"landing/{batch_idx}-{file_idx}.parquet",
                SNAPSHOTS,
                batch[::-1][file_idx::n_files],
            )
        await_streams(job.start(spark, Run(str(tmp_path / "checkpoint"))))
    logged_events = (
        decode_events(read_event_log(spark, job.log))
        .orderBy("arrived_at", "message_id")
        .collect()
    )
    assert [(row.message_id, row.log_offset, row.speed) for row in logged_events] == [
        (n, n, n) for n in range(60)
    ]
    replay_log(spark, job.log, str(tmp_path / "index"))
    assert rows(index_table(spark, tmp_path / "index").read(), "speed") == list(
        zip(range(2, 55, 5))
    )


def test_late_event_detection_after_ordered_ingest_scans_log_twice(
    large_spark, tmp_path
):
    # Synthetic polls: one per minute, plus a duplicate, two with a null or empty body and one with a stale reading.
    poll_times = [at(f"10:{minute:02d}") for minute in range(20)]
    polls = [
        (n, 1, ts, body(make_roadway("m", ts.isoformat(), item(7, n, n))))
        for n, ts in enumerate(poll_times)
    ]
    polls += [
        polls[3],
        (20, 1, at("10:20"), None),
        (21, 1, at("10:21"), ""),
        (22, 1, at("10:22"), polls[0][3]),
    ]
    data_dir = write_data_folder(
        tmp_path, flow_snapshots=polls, tmc_catalog=[(1, 7, 48.0, 11.0)]
    )
    actual = []

    def ingest() -> None:
        logged_df = ingest_in_poll_order(
            large_spark, data_dir, stops=["2024-01-01 10:08"]
        )
        actual.extend(rows(logged_df, "log_position", "speed", "is_late"))

    stages = collect_stage_metrics(large_spark, ingest)
    speeds = [*sorted([*range(20), 3] * 2), 0, 0]
    assert actual == [
        (position, speed, position > 42) for position, speed in enumerate(speeds, 1)
    ]
    assert sum(stage.rows_read == len(speeds) for stage in stages) == 2


def test_append_counts_events_once_and_journal_splits_log_evenly(large_spark, tmp_path):
    log = FolderLog(str(tmp_path / "log"))
    assert log.arrival_cuts(large_spark) is None
    for n_events in (13, 27):
        file = write_parquet_file(
            tmp_path / f"{n_events}.parquet",
            EVENTS,
            [event(n, "10:01", n) for n in range(n_events)],
        )
        events_df = read_files(large_spark, file, EVENTS)
        stages = collect_stage_metrics(
            large_spark, partial(write_event_log, events_df, log.path)
        )
        assert sum(stage.rows_read for stage in stages) <= 4 * n_events
    arrivals = rows(
        read_event_log(large_spark, log.path).selectExpr(
            "unix_micros(arrived_at)", "message_id"
        )
    )
    assert log.arrival_cuts(large_spark) == arrivals[5::5]


def test_closed_windows_are_written_to_bulk_files_exactly_once(
    spark, tmp_path, monkeypatch
):
    job = AggregateJob(
        str(tmp_path / "log"), str(tmp_path / "index"), bulk=str(tmp_path / "bulk")
    )
    run = Run(str(tmp_path / "checkpoint"), state_partitions=3)
    write_parquet_file(
        tmp_path / "log/0.parquet", MESSAGES, map(message, OUT_OF_ORDER_EVENTS[:4])
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_to_store)
        await_streams(job.start(spark, run))
    published = {
        file: file.read_bytes() for file in (tmp_path / "bulk").glob("batch-*/part-*")
    }
    write_parquet_file(
        tmp_path / "log/1.parquet", MESSAGES, map(message, OUT_OF_ORDER_EVENTS[4:])
    )
    await_streams(job.start(spark, run))
    assert published and all(
        file.read_bytes() == content for file, content in published.items()
    )
    stored_rows = rows(index_table(spark, job.index).read(), "speed")
    assert (
        rows(read_bulk_files(spark, job.bulk), "speed")
        == stored_rows
        == [(15,), (40,), (50,)]
    )
    assert len(list((tmp_path / "checkpoint/windows/state/0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_rate_limited_aggregation_reads_one_file_per_micro_batch(spark, tmp_path):
    for row in OUT_OF_ORDER_EVENTS[:2]:
        write_parquet_file(tmp_path / f"log/{row[0]}.parquet", MESSAGES, [message(row)])
    job = AggregateJob(str(tmp_path / "log"), str(tmp_path / "index"), max_files=1)
    await_streams(streams := job.start(spark, Run(str(tmp_path / "checkpoint"))))
    assert [
        progress.numInputRows
        for progress in streams[0].recentProgress
        if progress.numInputRows
    ] == [1, 1]


def test_catch_up_loses_no_events_and_replays_interrupted_fetch_exactly(
    large_spark, tmp_path, monkeypatch
):
    # Messages are 33 bytes, so two fit in a fetch. Partition 1 is an hour ahead; its first message exceeds fetch_bytes.
    lagging = [message(event(n, f"10:0{n}", 10 * n)) for n in range(1, 6)]
    leading = [
        (n, 1, *message(event(n, "11:00", 1, mid=mid))[2:])
        for n, mid in ((20, "long" * 50), (30, "m"))
    ]
    corrupt = [
        (n, 2, n, at("12:00"), payload)
        for n, payload in ((40, None), (41, b"\x01" * 70), (42, b"\x01"))
    ]
    write_parquet_file(
        tmp_path / "log/0.parquet", MESSAGES, lagging[:3] + leading + corrupt
    )
    job = CatchUpJob(str(tmp_path / "log"), str(tmp_path / "out"), fetch_bytes=70)
    job.run(large_spark, max_fetches=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_to_store)
        job.run(large_spark)
    assert not job.windows(large_spark).exists
    write_parquet_file(tmp_path / "log/1.parquet", MESSAGES, lagging[3:])
    job.run(large_spark)
    windows = rows(
        job.windows(large_spark).read(),
        "n_events",
        "speed",
        "first_fetch",
        "last_fetch",
    )
    assert windows == [(1, 50, 3, 3), (4, 25, 1, 3)]
    assert rows(
        read_files(large_spark, tmp_path / "out/quarantine", "message_id bigint")
    ) == [(40,), (41,), (42,)]


def test_fetch_prunes_files_when_partition_offsets_are_far_apart(large_spark, tmp_path):
    # Synthetic 33-byte messages. Each file holds one fetch: 50 messages per partition.
    messages = [
        (n, n % 2, n % 2 * 10_000 + n, *message(event(n, "10:01", 50))[3:])
        for n in range(300)
    ]
    for file_idx in range(3):
        write_parquet_file(
            tmp_path / f"log/{file_idx}.parquet",
            MESSAGES,
            messages[100 * file_idx :][:100],
        )
    job = CatchUpJob(str(tmp_path / "log"), str(tmp_path / "out"), fetch_bytes=50 * 33)
    stages = collect_stage_metrics(
        large_spark, lambda: job.run(large_spark, max_fetches=2)
    )
    assert sum(stage.rows_read >= len(messages) for stage in stages) == 1
    assert sum(stage.rows_shuffled >= len(messages) for stage in stages) == 1


def test_fetches_count_duplicates_and_skip_messages_without_partition_or_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadpulse.streaming.catch_up._MAX_SCAN_RANGES", 2)
    # Synthetic 33-byte messages. The first fetch ends between two duplicates, and the later one
    # counts toward the second fetch's byte limit.
    messages = [message(event(n, "10:01", 50, code=n)) for n in (1, 2, 2, 3, 4)]
    shared_fields = message(event(5, "10:01", 50, code=5))[3:]
    messages += [
        (5, None, 5, *shared_fields),
        (6, 1, None, *shared_fields),
        (7, 2, 900, *message(event(7, "11:00", 50))[3:]),
    ]
    # Message IDs do not have to increase with the offset.
    messages += [
        (message_id, 3, offset, *shared_fields)
        for offset, message_id in enumerate((90, None, -5, 80))
    ]
    write_parquet_file(tmp_path / "log/0.parquet", MESSAGES, messages)
    job = CatchUpJob(str(tmp_path / "log"), str(tmp_path / "out"), fetch_bytes=70)
    job.run(spark)
    windows = rows(job.windows(spark).read(), "tmc_code", "n_events", "last_fetch")
    assert windows == [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 1, 3), (5, 4, 2)]


def test_strict_ingest_rejects_entire_invalid_batch_and_filters_by_bbox(
    spark, tmp_path
):
    job = IngestJob(
        str(tmp_path / "landing"),
        None,
        str(tmp_path / "log"),
        bbox="48.17,11.54;48.15,11.57",
    )
    run = Run(str(tmp_path / "checkpoint"))
    write_snapshot_file(
        tmp_path / "landing",
        1,
        "10:01",
        item(27944, 30),
        item(27945, 40),
        item(1, "fast"),
    )
    await_streams(job.start(spark, run))
    write_snapshot_file(tmp_path / "landing", 2, "10:02", item(27944, 31, "fast"))
    with pytest.raises(
        StreamingQueryException, match="snapshot 2: .* has no usable SP"
    ):
        await_streams(job.start(spark, run))
    assert read_logged_speeds(spark, job.log) == [30]


def test_aggregation_emits_each_window_once_and_drops_only_events_for_closed_windows(
    spark, tmp_path
):
    job = AggregateJob(str(tmp_path / "log"), str(tmp_path / "index"))
    run = Run(str(tmp_path / "checkpoint"))
    speeds_per_run = []
    for row in OUT_OF_ORDER_EVENTS:
        write_parquet_file(tmp_path / f"log/{row[0]}.parquet", MESSAGES, [message(row)])
        await_streams(job.start(spark, run))
        delete_last_commits(tmp_path / "checkpoint")
        speeds_per_run.append(
            [speed for (speed,) in rows(index_table(spark, job.index).read(), "speed")]
        )
    assert speeds_per_run == [[], [], [], [15], [15], [15, 40, 50]]


def test_aggregation_fails_on_corrupt_message_unless_quarantine_is_configured(
    spark, tmp_path
):
    truncated_message = (9, 3, 77, at("12:00"), b"\x04m")
    log_path = write_parquet_file(
        tmp_path / "log/0.parquet",
        MESSAGES,
        [*map(message, OUT_OF_ORDER_EVENTS), truncated_message],
    )
    run = Run(str(tmp_path / "checkpoint"))
    index_path = str(tmp_path / "index")
    quarantine_path = str(tmp_path / "corrupt")
    with pytest.raises(StreamingQueryException, match="message 9 is corrupt"):
        await_streams(AggregateJob(log_path, index_path).start(spark, run))
    await_streams(AggregateJob(log_path, index_path, quarantine_path).start(spark, run))
    assert rows(index_table(spark, index_path).read(), "speed") == [(40,), (40,), (50,)]
    assert rows(
        spark.read.parquet(quarantine_path),
        "log_partition",
        "log_offset",
        "payload",
        "reason",
    ) == [(3, 77, b"\x04m", "ends early")]


def test_ingest_and_aggregation_run_concurrently_and_pick_up_new_snapshots(
    spark, tmp_path
):
    ingest_job = IngestJob(str(tmp_path / "landing"), None, str(tmp_path / "log"))
    aggregate_job = AggregateJob(ingest_job.log, str(tmp_path / "index"), minutes=3)
    run = Run(str(tmp_path / "checkpoint"), every_s=1)
    write_snapshot_file(tmp_path / "landing", 1, "10:01", item(27944, 30, 50))
    streams = ingest_job.start(spark, run.part("ingest")) + aggregate_job.start(
        spark, run.part("aggregate")
    )
    try:
        write_snapshot_file(tmp_path / "draft", 2, "10:04", item(27944, 10))
        (tmp_path / "draft").rename(tmp_path / "landing/later")
        deadline = time.monotonic() + 120
        while not (
            stored_rows := rows(
                index_table(spark, aggregate_job.index).read(), "window_end", "speed"
            )
        ):
            assert time.monotonic() < deadline and all(
                stream.isActive for stream in streams
            )
            time.sleep(0.3)
    finally:
        for stream in streams:
            stream.stop()
    assert stored_rows == [("2024-01-01 10:03:00", 40.0)]


def test_sliding_windows_close_as_watermark_advances(emitted):
    def transform(events_df):
        return views.sliding_means(events_df, minutes=15, slide_minutes=5).select(
            "window_end", "speed"
        )

    assert emitted(transform, event(1, "10:01", 10), event(2, "10:06", 30)) == [
        ("2024-01-01 10:05:00", 10)
    ]
    assert [speed for _, speed in emitted(transform, event(3, "10:21", 99))] == [
        10,
        20,
        20,
        30,
    ]


def test_tile_speed_weights_locations_equally_across_restarts(emitted):
    def transform(events_df):
        return views.tile_speeds(events_df, chars=6, minutes=15).select(
            "n_docs", "avg_speed"
        )

    assert (
        emitted(
            transform,
            *[event(n, "10:01", 10) for n in range(1, 9)],
            event(9, "10:07", 20, code=2),
        )
        == []
    )
    assert emitted(transform, event(10, "10:14", 60), event(11, "10:16", 99)) == [
        (3, 30)
    ]


def test_live_windows_without_historical_baseline_are_retained(spark, emitted):
    typical_df = frame(
        spark,
        "tmc_code bigint, hour_of_day int, typical_speed double",
        [(1, 10, 40.0), (2, 10, 0.0)],
    )

    def transform(events_df):
        return views.versus_typical(events_df, typical_df).select(
            "tmc_code", "speed_ratio"
        )

    assert (
        emitted(transform, *[event(code, "09:59", 10, code) for code in (1, 2, 3)])
        == []
    )
    assert emitted(transform, event(4, "10:01", 99)) == [
        (1, 0.25),
        (2, None),
        (3, None),
    ]


def test_open_session_survives_restart_and_is_closed_by_fast_traffic(emitted):
    def transform(events_df):
        return alerts.slow_sessions(events_df, gap_s=300)

    assert (
        emitted(
            transform,
            event(1, "10:00", 10),
            event(2, "10:02", 80),
            event(3, "10:03", -1),
        )
        == []
    )
    assert emitted(transform, event(4, "10:05", 0), event(5, "10:10:59", 80)) == []
    assert emitted(transform, event(6, "10:11", 80, code=2)) == [
        (1, ms("10:00"), ms("10:05"), 2, 5.0)
    ]


def test_silence_alert_fires_when_other_locations_advance_watermark(emitted):
    def transform(events_df):
        return alerts.silences(events_df, silence_s=600)

    assert (
        emitted(
            transform,
            event(1, "10:00", 70),
            event(2, "10:10", -1),
            event(3, "10:10", 5),
        )
        == []
    )
    assert emitted(transform, event(4, "10:21:00", 1, code=2)) == []
    assert emitted(transform, event(5, "10:21:01", 1, code=2)) == [
        (1, ms("10:10"), 5.0)
    ]
    assert emitted(transform, event(6, "10:22", 1)) == [(1, ms("10:10"), 5.0)]


def test_speed_drop_alert_fires_on_window_close_unless_previous_window_is_empty(
    emitted,
):
    alert = (1, "2024-01-01 10:10:00", 39.0, 80.0)
    assert (
        emitted(alerts.sudden_drops, event(1, "10:01", 80), event(2, "10:06", 39)) == []
    )
    assert emitted(alerts.sudden_drops, event(3, "10:11", 19.5)) == [alert]
    assert emitted(alerts.sudden_drops, event(4, "10:21", 1), event(5, "11:00", 1)) == [
        alert
    ]


def test_slowdown_spread_emits_each_pair_once_across_batches(emitted):
    def transform(events_df):
        return alerts.slowdown_spread(events_df, within_s=120).select(
            "from_code", "to_code"
        )

    assert (
        emitted(transform, event(1, "10:01", 5, code=1), event(2, "10:01", 6, code=1))
        == []
    )
    later_events = [
        event(4, "10:03", 5, code=2),
        event(5, "10:03:01", 5, code=3),
        event(6, "10:02", 5, code=4, mid="M"),
    ]
    assert emitted(transform, event(3, "10:01", 5, code=1), *later_events) == [
        (1, 2),
        (2, 3),
    ]


def test_events_are_deduplicated_by_key_across_batches(spark, tmp_path, feed):
    feed(
        tables.keep_distinct_events,
        [event(5, "10:00", 1), event(6, "10:00", 2), event(7, "10:00", 3, mid="m ")],
    )
    feed(
        tables.keep_distinct_events,
        [event(1, "10:00", 4), event(8, "10:00", 5, code=2)],
    )
    delete_last_commits(tmp_path / "checkpoint")
    feed(tables.keep_distinct_events, [event(9, "11:00", 6)])
    feed(tables.keep_distinct_events, [event(10, "10:00", 7)])
    stored_df = tables.distinct_events_table(spark, tmp_path / "out").read()
    assert rows(stored_df, "event_id", "speed") == [(5, 1), (7, 3), (8, 5), (9, 6)]


def test_dedup_state_stores_only_last_minute_of_backlog(spark, tmp_path, feed):
    backlog = [event(code, "09:00", 1, code=code) for code in range(10, 20_010)]
    recent_events = [
        event(1, "10:00", 1),
        event(2, "10:00:01", 1),
        event(3, "10:01", 1),
    ]
    feed(tables.keep_distinct_events, backlog + recent_events)
    checkpoint_dir = tmp_path / "checkpoint"
    assert sum(
        file.stat().st_size for file in checkpoint_dir.rglob("*") if file.is_file()
    ) < len(backlog)
    state_df = tables.dedup_state_table(spark, Run(str(checkpoint_dir))).read()
    assert rows(state_df, "event_time") == [
        ("2024-01-01 10:00:01",),
        ("2024-01-01 10:01:00",),
    ]

    next_batch = [
        event(4, "10:00", 1),
        event(5, "10:00:01", 1),
        event(6, "10:00:01", 1, code=2),
        event(7, "09:00", 1),
    ]
    feed(tables.keep_distinct_events, next_batch)
    stored_df = tables.distinct_events_table(spark, tmp_path / "out").read()
    assert rows(stored_df, "event_id") == [
        (event_id,) for event_id in (1, 2, 3, 6, *range(10, 20_010))
    ]


def test_older_reading_does_not_overwrite_latest_and_batch_replay_is_idempotent(
    spark, tmp_path, feed
):
    feed(tables.keep_latest_speeds, [event(1, "10:05", 50), event(2, "10:05", 55)])
    delete_last_commits(tmp_path / "checkpoint")
    feed(
        tables.keep_latest_speeds, [event(3, "08:00", 5), event(4, "08:00", 6, code=2)]
    )
    stored_df = tables.latest_speed_table(spark, tmp_path / "out").read()
    assert rows(stored_df, "tmc_code", "speed", "n_events") == [(1, 55, 3), (2, 6, 1)]


def test_late_events_correct_published_window_and_batch_replay_is_idempotent(
    spark, tmp_path, feed
):
    feed(
        tables.keep_corrected_windows,
        [event(1, "10:01", 10), event(2, "2024-01-09 10:00", 70)],
    )
    feed(tables.keep_corrected_windows, [event(3, "10:02", 40), event(4, "10:03", 40)])
    delete_last_commits(tmp_path / "checkpoint")
    feed(tables.keep_corrected_windows, [])
    stored_df = tables.corrected_windows_table(spark, tmp_path / "out").read()
    assert rows(stored_df, "n_events", "speed", "n_versions", "first_speed") == [
        (1, 70, 1, 70),
        (3, 30, 2, 10),
    ]


@pytest.mark.parametrize(
    "keep, table",
    [
        (tables.keep_corrected_windows, tables.corrected_windows_table),
        (tables.keep_latest_speeds, tables.latest_speed_table),
    ],
)
def test_late_event_rewrites_only_affected_partition(
    spark, tmp_path, feed, keep, table
):
    feed(keep, [event(n, f"{n:02d}:01", 10, code=n) for n in range(1, 9)])
    files_before = set(table(spark, tmp_path / "out").read().inputFiles())
    feed(keep, [event(20, "03:02", 40, code=3)])
    assert (
        len(files_before) > 4
        and len(files_before - set(table(spark, tmp_path / "out").read().inputFiles()))
        == 1
    )


@pytest.mark.parametrize("name", [*APPEND_CONSUMERS, "distinct-events"])
def test_state_is_evicted_after_watermark_passes(spark, tmp_path, name):
    metrics_session = spark.newSession()
    metrics_session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    burst_events = [event(code, "10:00", 5, code) for code in range(40)]
    later_events = [event(40, "11:00", 5)]
    state_sizes = []
    for batch_idx, events in enumerate([burst_events, later_events]):
        write_parquet_file(
            tmp_path / f"log/{batch_idx}.parquet", MESSAGES, map(message, events)
        )
        stream = start_log_consumer(
            metrics_session,
            name,
            f"{tmp_path}/log",
            f"{tmp_path}/out",
            Run(f"{tmp_path}/checkpoint"),
        )
        await_streams([stream])
        state_sizes.append(
            sum(
                operator.numRowsTotal for operator in stream.lastProgress.stateOperators
            )
        )
    assert state_sizes[0] >= 40 and state_sizes[1] <= 5


def test_incremental_results_match_single_backlog_for_time_ordered_events(
    spark, tmp_path
):
    backlog_queries = {
        "sliding-means": queries.stream_sliding_average,
        "tile-speeds": queries.stream_tile_speeds,
        "slow-sessions": queries.stream_slow_sessions,
        "silences": queries.stream_silence_alerts,
        "sudden-drops": queries.stream_sudden_drops,
        "slowdown-spread": queries.stream_slowdown_spread,
    }
    data_dir = require_sample_data_dir("sf0.01")
    batch_boundaries = [
        "2025-03-01",
        "2025-03-19 08:12:30",
        "2025-03-19 08:16",
        "2025-03-20 16:21",
        "2025-04-01",
    ]
    for start_ms, end_ms in pairwise(map(ms, batch_boundaries)):
        batch_df = (
            DataFolder(spark, data_dir)
            .events()
            .filter(f"ts_ms >= {start_ms} AND ts_ms < {end_ms}")
        )
        append_segment(batch_df, tmp_path / "inbox")
        events_df = read_files(spark, tmp_path / "inbox", EVENTS, streaming=True)
        run = Run(f"{tmp_path}/checkpoints")
        await_streams(
            [
                append_to_files(view(events_df), f"{tmp_path}/{n}", run.part(n))
                for n, view in APPEND_CONSUMERS.items()
            ]
        )
    for name, query in backlog_queries.items():
        assert (
            assert_matches_sql(
                spark.read.parquet(f"{tmp_path}/{name}"), expected_sql(query), data_dir
            )
            > 0
        )
