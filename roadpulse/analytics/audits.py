"""Data quality audits for log offsets, duplicate events and indexed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftright,
    unix_seconds,
    when,
)

from roadpulse.functions.clock import WINDOW_MINUTES
from roadpulse.operators.documents import SAMPLE_KEY, aggregate_per_sample
from roadpulse.operators.events import EVENT_KEY, decode_messages
from roadpulse.operators.timeline import find_runs
from roadpulse.operators.windows import aggregate_per_window
from roadpulse.session import staged


def audit_log(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, and corrupt and duplicate payload counts for each log partition."""
    # Group duplicates first so that each distinct payload is decoded only once.
    payloads = decode_messages(messages.groupBy("log_partition", "payload").count())
    is_corrupt = col("reason").isNotNull()
    payload_stats = payloads.groupBy("log_partition").agg(
        F.sum("count").alias("n_messages"),
        F.sum(when(is_corrupt, col("count")).otherwise(0)).alias("n_corrupt"),
        F.sum(when(is_corrupt, 0).otherwise(col("count") - 1)).alias("n_repeats"),
    )
    return payload_stats.join(find_offset_gaps(messages), "log_partition").select(
        "log_partition",
        "n_messages",
        "first_offset",
        "last_offset",
        "n_missing",
        "n_holes",
        "n_corrupt",
        "n_repeats",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return ``first_offset, last_offset, n_missing, n_holes`` for each log partition without sorting it.

    Offsets are encoded as a bitmap of 64-bit words. A contiguous run starts at each set bit whose previous bit
    is unset. The last offset in a word also sets a carry bit on the next word, so runs can span word boundaries.
    """
    offset = col("log_offset")
    word_index = shiftright(offset, 6)
    bit_index = offset.bitwiseAND(63).cast("int")
    offsets_by_word = messages.select(
        "log_partition",
        offset,
        explode(sequence(word_index, word_index + (bit_index == 63).cast("int"))).alias(
            "word"
        ),
    )
    is_in_word = col("word") == word_index
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = offsets_by_word.groupBy("log_partition", "word").agg(
        bit_or(when(is_in_word, bit_mask).otherwise(0)).alias("present"),
        F.max((~is_in_word).cast("bigint")).alias("carried"),
        F.min(offset).alias("least"),
        F.max(offset).alias("greatest"),
    )
    run_starts = col("present").bitwiseAND(
        bitwise_not(shiftleft("present", 1).bitwiseOR(col("carried")))
    )
    return bitmap.groupBy("log_partition").agg(
        F.min("least").alias("first_offset"),
        F.max("greatest").alias("last_offset"),
        (F.max("greatest") - F.min("least") - F.sum(bit_count("present")) + 1).alias(
            "n_missing"
        ),
        (F.sum(bit_count(run_starts)) - 1).alias("n_holes"),
    )


def measure_duplicate_impact(
    events: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return windows containing duplicate event keys, with the count and mean speed before and after deduplication."""
    key_stats = events.groupBy(*EVENT_KEY).agg(
        count("*").alias("n"),
        F.sum("speed").alias("total"),
        F.min("speed").alias("survivor"),
    )
    window_stats = aggregate_per_window(
        key_stats,
        F.sum("n").alias("n_events"),
        (F.sum("total") / F.sum("n")).alias("raw_speed"),
        count("*").alias("n_identities"),
        avg("survivor").alias("dedup_speed"),
        minutes=minutes,
    )
    return window_stats.filter("n_identities < n_events")


def reconcile_series(
    series: DataFrame,
    events: DataFrame,
    tolerance: float,
    minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Compare a speed series with the per-window mean speeds of ``events``, within the events' time range.

    ``status`` is ``only_index``, ``only_log``, ``differs`` (by more than ``tolerance``) or ``agrees``.
    """
    log_speeds = staged(
        aggregate_per_window(events, avg("speed").alias("log_speed"), minutes=minutes),
        "log-means",
    )
    end_s = unix_seconds("window_end")
    min_end_s, max_end_s = log_speeds.agg(F.min(end_s), F.max(end_s)).first()
    index_speeds = series.filter(end_s.between(min_end_s, max_end_s)).select(
        *SAMPLE_KEY, col("speed").alias("index_speed")
    )
    status = (
        when(col("log_speed").isNull(), "only_index")
        .when(col("index_speed").isNull(), "only_log")
        .when(F.abs(col("index_speed") - col("log_speed")) > tolerance, "differs")
        .otherwise("agrees")
    )
    return index_speeds.join(log_speeds, SAMPLE_KEY, "full").withColumn(
        "status", status
    )


def audit_location_quality(parsed_docs: DataFrame) -> DataFrame:
    """Report unparseable documents, conflicting, negative and stuck speeds, and the latest window end per location."""
    valid_window_end = when(col("reason").isNull(), col("window_end"))
    window_stats = aggregate_per_sample(
        parsed_docs.filter("tmc_code IS NOT NULL").withColumn(
            "window_end", valid_window_end
        ),
        count("*").alias("n_docs"),
        max_by("speed", "doc_id").alias("speed"),
        (F.min("speed") < F.max("speed")).alias("is_conflict"),
    )
    window_stats = staged(window_stats, "stored-windows")
    is_sample = col("window_end").isNotNull()
    counts = window_stats.groupBy("tmc_code").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum(when(is_sample, 0).otherwise(col("n_docs"))).alias("n_unreadable"),
        count("window_end").alias("n_samples"),
        count_if(is_sample & col("is_conflict")).alias("n_conflicts"),
        count_if(is_sample & (col("speed") < 0)).alias("n_negative"),
        F.max("window_end").alias("last_end"),
    )
    stuck_runs = find_runs(
        window_stats.filter(is_sample), state=col("speed"), min_windows=2
    )
    longest_runs = stuck_runs.groupBy("tmc_code").agg(
        F.max("n_windows").alias("longest")
    )
    longest_stuck = coalesce("longest", least("n_samples", lit(1))).alias(
        "longest_stuck"
    )
    return counts.join(longest_runs, "tmc_code", "left").select(
        *counts.columns[:-1], longest_stuck, "last_end"
    )
