"""End-to-end CLI tests, from raw feed responses to a tile map."""

import pytest

from roadpulse.cli import main
from roadpulse.schemas import CATALOG_EDITS, RAW_DOCUMENTS
from roadpulse.sources.speed_index import write_speed_index
from roadpulse.streaming.catch_up import CatchUpJob
from roadpulse.streaming.tables import latest_speed_table
from tests.builders import (
    SERIES_SCHEMA,
    at,
    body,
    documents,
    frame,
    item,
    make_roadway,
    samples,
    write_parquet_file,
)
from tests.support import rows, require_sample_data_dir


@pytest.fixture
def run(spark, tmp_path):
    """Write a sample feed and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "feed").mkdir()
    for minute, speeds in (("01", (30, 50)), ("07", (10,))):
        payload = body(
            make_roadway(
                "m", f"2024-01-01T10:{minute}:00Z", item(27944, *speeds), item(5, 99)
            )
        )
        (tmp_path / f"feed/{minute}.json").write_text(payload)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_streaming_jobs_populate_index_for_search_and_export(
    spark, tmp_path, run, capsys
):
    run(
        "live --snapshots @feed --format raw --log @log --index @index --state @state --on-error quarantine"
    )
    run("ingest --snapshots @feed --format raw --log @log --state @state")
    run("aggregate --log @log --index @index --state @state")
    run("search --index @index --start 2024-01-01T10:05 --bbox 48,11;49,12")
    assert (
        "|27944   |2024-01-01T10:05:00+0000|48.1598,11.56305|40.0 |"
        in capsys.readouterr().out
    )
    run("tile-map --index @index --chars 7 --output @tiles")
    assert rows(spark.read.parquet(f"{tmp_path}/tiles")) == [
        ("u281zp5", 1, 40.0, 48.1598, 11.56305)
    ]
    run("export-bulk --index @index --to @bulk")
    run("export-tsv --log @log --to @tsv")
    assert (tmp_path / "bulk/mapping.json").exists() and spark.read.text(
        f"{tmp_path}/tsv"
    ).count() == 3


def test_views_and_tables_reflect_log_ingested_in_micro_batches(spark, tmp_path, run):
    run("ingest --snapshots @feed --format raw --max-files 1 --log @log --state @state")
    assert len(list(tmp_path.glob("log/segment-*"))) == 2
    run("catch-up --log @log --to @caught-up --fetch-bytes 80")
    assert rows(
        CatchUpJob("", f"{tmp_path}/caught-up").windows(spark).read(),
        "speed",
        "n_events",
    ) == [(40.0, 2)]
    run("watch sliding-means --log @log --to @sliding --state @state")
    run("watch latest-speeds --log @log --to @latest --state @state")
    assert rows(spark.read.parquet(f"{tmp_path}/sliding")) == [
        (27944, "2024-01-01 10:05:00", 2, 40.0)
    ]
    assert rows(
        latest_speed_table(spark, tmp_path / "latest").read(), "speed", "n_events"
    ) == [(10.0, 3)]


def test_maintenance_jobs_can_be_chained(spark, tmp_path, run):
    write_parquet_file(
        tmp_path / "edits.parquet", CATALOG_EDITS, [(1, at("11:00"), 5, 1.0, 2.0)]
    )
    write_parquet_file(
        tmp_path / "old.parquet",
        RAW_DOCUMENTS,
        documents(samples(1, "2023-12-01 10:05", [20, 40])),
    )
    for command in (
        "store-catalog --table @catalog",
        "ingest-until-fault --snapshots @feed --format raw --catalog @catalog --log @log --quarantine @stops",
        "recover --snapshots @feed --format raw --catalog @catalog --edits @edits.parquet --log @log --ledger @ledger",
        "merge-edits --edits @edits.parquet --table @catalog --quarantine @rejected",
        "archive --log @log --archive @archive --quarantine @unarchived",
        "replay --log @log --index @index",
        "import-documents --documents @old.parquet --index @index --quarantine @unreadable",
        "backfill --snapshots @feed --format raw --index @index --quarantine @faults --dates 2024-01-01",
        "repair --log @log --index @index --quarantine @corrupt",
        "compact --index @index --hourly-until 2024-01-01",
        "search --index @index --output @found",
    ):
        run(command)
    actual = rows(spark.read.parquet(f"{tmp_path}/found"), "tmc_code", "speed")
    assert actual == [(1, 30), (5, 99), (5, 99), (27944, 10), (27944, 40)]


def test_lists_and_runs_registered_queries(spark, capsys):
    main(["list"])
    assert "window_average_speed" in capsys.readouterr().out
    main(
        [
            "query",
            "approx_heavy_locations",
            "--data",
            require_sample_data_dir("sf0.001"),
            "--set",
            "one_in=1",
        ]
    )
    assert [line for line in capsys.readouterr().out.split() if "|" in line] == [
        "|tmc_code|n_events|n_total|"
    ]


def test_model_trained_on_index_predicts_daily_slowdown(spark, tmp_path, run):
    speeds = [60, 61] * 6 + [10, 11] * 6
    series = [
        sample
        for day in range(1, 29)
        for sample in samples(1, f"2024-02-{day:02d} 07:00", speeds)
    ]
    write_speed_index(
        frame(spark, SERIES_SCHEMA, series + samples(1, "2024-02-29 07:55", [5])),
        f"{tmp_path}/index",
    )
    write_speed_index(
        frame(spark, SERIES_SCHEMA, samples(1, "2024-02-29 07:00", speeds[:12])),
        f"{tmp_path}/index",
    )
    run("train --index @index --end 2024-02-29 --model @model")
    run(
        "forecast --index @index --model @model --at 2024-02-29T07:55 --output @forecast"
    )
    ((code, window_end, last_speed, predicted_speed, risk),) = rows(
        spark.read.parquet(f"{tmp_path}/forecast")
    )
    assert (code, window_end, last_speed) == (1, "2024-02-29 08:10:00", 61)
    assert predicted_speed < 20 and risk > 0.5


@pytest.mark.parametrize("options", ["--chars 13", "--bbox 1,2", "--start yesterday"])
def test_invalid_arguments_fail_fast(options):
    with pytest.raises(SystemExit):
        main(["tile-map", "--index", "nowhere", *options.split()])
