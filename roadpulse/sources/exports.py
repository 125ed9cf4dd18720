"""Text exports for downstream systems: search index bulk-load files and TSV events."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get_json_object,
    lit,
    split_part,
    struct,
    to_json,
    unix_millis,
)

from roadpulse.operators.documents import to_speed_documents
from roadpulse.operators.events import events_to_tsv
from roadpulse.sources.files import Folder, write_once

# Document field mapping, which must be applied to the search index before the first load.
INDEX_MAPPING = {
    "properties": {
        "tmc_code": {"type": "long"},
        "location": {"type": "geo_point"},
        "speed": {"type": "double"},
        "timestamp": {"type": "date", "format": "yyyy-MM-dd'T'HH:mm:ssZ"},
    }
}

_DOCUMENTS_PER_FILE = 100_000
_BULK_ACTION_PREFIX = '{"index":'
_DOCUMENT_SCHEMA = "tmc_code bigint, location string, speed double, timestamp string"


def write_bulk_files(
    speeds: DataFrame, path: str, documents_per_file: int = _DOCUMENTS_PER_FILE
) -> None:
    """Write window means as bulk-load JSON lines, with ``mapping.json`` beside them.

    A document's id is its code and window end, so loading a file again overwrites instead of doubling.
    Action and document are written as one record, which keeps the two lines together in one file.
    """
    _write_bulk_lines(speeds, path, documents_per_file)
    prepare_bulk_folder(speeds.sparkSession, path)


def prepare_bulk_folder(spark: SparkSession, path: str) -> None:
    """Write ``mapping.json`` unless it is there, so that a loader can set up its index before the first document."""
    folder = Folder(spark, path)
    if not folder.has("mapping.json"):
        folder.write_text("mapping.json", json.dumps(INDEX_MAPPING, indent=2) + "\n")


def publish_bulk_files(speeds: DataFrame, path: str, batch_name: str) -> None:
    """Publish bulk files (see :func:`write_bulk_files`) to subfolder ``batch_name`` of a folder watched by a loader.

    The files appear atomically and are immutable. This is a no-op if ``batch_name`` exists or ``speeds`` is empty.
    """
    if not speeds.isEmpty():
        write_once(
            Folder(speeds.sparkSession, path),
            batch_name,
            partial(_write_bulk_lines, speeds),
        )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by :func:`write_bulk_files`, with their id as ``doc_key`` and parent ``folder`` name."""
    records = spark.read.text(
        path,
        lineSep=_BULK_ACTION_PREFIX,
        pathGlobFilter="part-*",
        recursiveFileLookup=True,
    )
    action, document = (
        split_part("value", lit("\n"), lit(line_number)) for line_number in (1, 2)
    )
    parsed = records.filter("value != ''").select(
        get_json_object(concat(lit(_BULK_ACTION_PREFIX), action), "$.index._id").alias(
            "doc_key"
        ),
        from_json(document, _DOCUMENT_SCHEMA, {"mode": "FAILFAST"}).alias("document"),
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("folder"),
    )
    return parsed.select("doc_key", "document.*", "folder")


def write_events_tsv(events: DataFrame, path: str) -> None:
    """Write events to a new folder of UTF-8 TSV files, one line per event."""
    events_to_tsv(events).write.text(path)


def _write_bulk_lines(
    speeds: DataFrame, path: str, documents_per_file: int = _DOCUMENTS_PER_FILE
) -> None:
    doc_id = concat_ws("-", "tmc_code", unix_millis("window_end")).alias("_id")
    action = to_json(struct(struct("_id").alias("index")))
    document = to_json(struct(*INDEX_MAPPING["properties"]))
    records = to_speed_documents(speeds, doc_id).select(
        concat_ws("\n", action, document)
    )
    records.write.option("maxRecordsPerFile", documents_per_file).text(path)
