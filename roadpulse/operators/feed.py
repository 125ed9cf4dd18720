"""From raw feed snapshots to typed speed readings.

A snapshot's ``body`` nests five lists: ``RWS`` → ``RW`` (roadways) → ``FIS`` → ``FI`` (flow items, in driving
order) → ``CF`` (readings). The body or an element is *faulty* if it is no JSON object, or if a field that it
should have is missing, null or unusable. A fault spoils only what lies inside the faulty element.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_replace,
    row_number,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    unix_millis,
    when,
)

from roadpulse.functions.text import parse_code, parse_number, parse_timestamp

# Each list, with the column that holds an element's zero-based position in it.
POSITION_COLUMNS = {
    "RWS": "rws_no",
    "RW": "rw_no",
    "FIS": "fis_no",
    "FI": "fi_no",
    "CF": "cf_no",
}

# Each required field, with the number of lists around the element that should have it.
_FIELD_DEPTHS = {
    "RWS": 0,
    "RW": 1,
    "mid": 2,
    "PBT": 2,
    "FIS": 2,
    "FI": 3,
    "TMC": 4,
    "PC": 4,
    "CF": 4,
    "SP": 5,
}

_ITEM_SCHEMA = "struct<TMC: struct<PC: variant>, CF: array<struct<SP: string>>>"
_ROADWAY_SCHEMA = (
    f"struct<mid: variant, PBT: string, FIS: array<struct<FI: array<{_ITEM_SCHEMA}>>>>"
)
_BODY_SCHEMA = f"struct<RWS: array<struct<RW: array<{_ROADWAY_SCHEMA}>>>, END: string>"

# Parsing rewrites numbers, so those for which it matters are quoted first: ids that are no short plain
# integers (the code 123.0 is not the code 123), and speeds that may be a negative zero.
_NO_PLAIN_INTEGER = r"(?![1-9]\d{0,17}+[\s,}])"
_NUMBER_QUOTING_PATTERNS = {
    "mid": _NO_PLAIN_INTEGER,
    "PC": _NO_PLAIN_INTEGER,
    "SP": "(?=-0)",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_flow_json(snapshots: DataFrame) -> DataFrame:
    """Replace ``body`` by its typed list ``RWS``, which is null if the body is faulty.

    The text goes through a variant, because that cast turns an element of the wrong kind into a null in
    its place, where ``from_json`` would lose its neighbours too. Parsing the body as the first element of
    a list, before an end mark that it cannot know, makes text after the closing brace a fault.
    """
    plain = body = col("body")
    for name in _NUMBER_QUOTING_PATTERNS:
        spellings = "".join(
            rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name
        )
        plain = regexp_replace(plain, f'"{spellings}"', f'"{name}"')
    quoted = when(body.contains("\\u00"), plain).otherwise(body)
    # One pass per name is the faster way, because a pattern that starts with plain text can skip ahead.
    for name, condition in _NUMBER_QUOTING_PATTERNS.items():
        quoted = regexp_replace(
            quoted, rf'"{name}"\s*+:\s*+{condition}({_JSON_NUMBER})', f'"{name}":"$1"'
        )
    mark = uuid.uuid4().hex
    pair = try_parse_json(concat(lit("["), quoted, lit(f',{{"END":"{mark}"}}]')))
    parsed = snapshots.withColumn(
        "body", try_variant_get(pair, "$", f"array<{_BODY_SCHEMA}>")
    )
    is_whole = (size(body) == 2) & (get(body, 1)["END"] == mark)
    return parsed.withColumn("RWS", when(is_whole, get(body, 0)["RWS"])).drop("body")


def flatten_flow(parsed: DataFrame) -> DataFrame:
    """One row per reading, and one for each branch that ends before it reaches a reading.

    Adds the :data:`POSITIONS` (null below the end of a branch), the texts ``mid`` and ``pc``, the typed
    ``ts_ms``, ``tmc_code`` and ``speed``, and ``fault``: the first offending field of the outermost faulty
    element on the way to the row.
    """
    pc = _leaf_text(col("element.TMC.PC"))
    items = _explode_level(
        _item_lists(parsed), "FI", TMC=col("element.TMC"), PC=pc, CF=col("element.CF")
    )
    items = (
        items.drop("TMC")
        .withColumnRenamed("PC", "pc")
        .withColumn("tmc_code", parse_code(col("pc")))
    )
    return _explode_level(
        items, "CF", SP=parse_number(col("element.SP"))
    ).withColumnRenamed("SP", "speed")


def is_valid_reading() -> Column:
    """Whether a row of :func:`flatten_flow` is a sound reading that lies inside nothing faulty."""
    return col("cf_no").isNotNull() & col("fault").isNull()


def project_readings(flat: DataFrame) -> DataFrame:
    """The valid readings among the rows of :func:`flatten_flow`, without their bookkeeping columns."""
    return flat.filter(is_valid_reading()).drop("fault", *POSITION_COLUMNS.values())


def valid_readings(snapshots: DataFrame) -> DataFrame:
    """Raw snapshots as valid readings: the snapshot's columns with ``mid, ts_ms, pc, tmc_code, speed``."""
    return project_readings(flatten_flow(parse_flow_json(snapshots)))


def is_reported_fault(is_known: Column) -> Column:
    """Whether a row of :func:`flatten_flow` is the one that stands for a fault that ingest would meet.

    That is the first row inside the faulty element. Ingest never opens the readings of an unknown code, so
    faults there are not reported.
    """
    inner = [
        when(_fault_depth() <= depth, col(name))
        for depth, name in enumerate(POSITION_COLUMNS.values())
    ]
    is_met = is_known | ~col("fault").isin("CF", "SP")
    return col("fault").isNotNull() & is_met & (greatest(lit(0), *inner) == 0)


def fault_report() -> list[Column]:
    """The ``path``, ``field`` and ``reason`` of the fault of a row of :func:`flatten_flow`."""
    steps = [
        when(_fault_depth() > depth, format_string(f"{field}[%d]", position))
        for depth, (field, position) in enumerate(POSITION_COLUMNS.items())
    ]
    path = concat_ws(".", lit("$"), *steps)
    reason = format_string("%s has no usable %s", path, "fault")
    return [path.alias("path"), col("fault").alias("field"), reason.alias("reason")]


def valid_item_lists(snapshots: DataFrame) -> DataFrame:
    """One row per ``FI`` list inside nothing faulty: ``mid``, ``ts_ms`` and ``items``.

    ``items`` has an element for every element of the list: its ``tmc_code``, null unless ``PC`` names one,
    and ``speeds``, those of its valid readings.
    """

    # Inside a lambda, a repeated expression is evaluated repeatedly. So the text is taken in a step of its own.
    def read(item: Column) -> Column:
        speeds = array_compact(
            transform(item["CF"], lambda reading: parse_number(reading["SP"]))
        )
        return struct(_leaf_text(item["TMC"]["PC"]).alias("pc"), speeds.alias("speeds"))

    def typed(item: Column) -> Column:
        return struct(
            parse_code(item["pc"]).alias("tmc_code"), item["speeds"].alias("speeds")
        )

    lists = _item_lists(parse_flow_json(snapshots)).filter(
        col("fault").isNull() & col("FI").isNotNull()
    )
    return lists.withColumn("items", transform(transform("FI", read), typed)).drop(
        "FI", "fault"
    )


def numbered_readings(snapshots: DataFrame) -> DataFrame:
    """Every reading, faulty or not, with its ``reading_no`` in document order and null for what is unusable."""
    # A snapshot was one row, so it fits one task. Numbering inside nested lambdas is slower than this sort.
    reading_no = row_number().over(
        Window.partitionBy("snapshot_id").orderBy(*POSITION_COLUMNS.values())
    )
    readings = flatten_flow(parse_flow_json(snapshots)).filter("cf_no IS NOT NULL")
    numbered = readings.withColumn("reading_no", reading_no.cast("bigint"))
    return numbered.select(
        "snapshot_id", "reading_no", "mid", "pc", "ts_ms", "speed", "tmc_code"
    )


def _item_lists(parsed: DataFrame) -> DataFrame:
    bodies = parsed.withColumn("fault", when(col("RWS").isNull(), "RWS"))
    roadways = _explode_level(
        _explode_level(bodies, "RWS", RW=col("element.RW")),
        "RW",
        mid=_leaf_text(col("element.mid")),
        PBT=unix_millis(parse_timestamp(col("element.PBT"))),
        FIS=col("element.FIS"),
    )
    return _explode_level(
        roadways.withColumnRenamed("PBT", "ts_ms"), "FIS", FI=col("element.FI")
    )


def _explode_level(rows: DataFrame, list_name: str, **fields: Column) -> DataFrame:
    """Unnest one list, read ``fields`` from each ``element``, and note the first of them that is null."""
    position = POSITION_COLUMNS[list_name]
    elements = rows.select(
        "*", posexplode_outer(list_name).alias(position, "element")
    ).withColumns(fields)
    offending = coalesce(*[when(col(name).isNull(), name) for name in fields])
    fault = coalesce("fault", when(col(position).isNotNull(), offending))
    return elements.withColumn("fault", fault).drop(list_name, "element")


def _leaf_text(leaf: Column) -> Column:
    """The text of a JSON string or integer. Other numbers were quoted before parsing."""
    return when(schema_of_variant(leaf).isin("STRING", "BIGINT"), leaf.cast("string"))


def _fault_depth() -> Column:
    cases = " ".join(
        f"WHEN '{field}' THEN {depth}" for field, depth in _FIELD_DEPTHS.items()
    )
    return expr(f"CASE fault {cases} END")
