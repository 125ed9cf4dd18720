"""Replay stored rows into a stream, batched by arrival time."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadpulse.functions.clock import timestamp_literal
from roadpulse.sources.files import Folder


def deliver(
    df: DataFrame,
    cutoffs: Sequence[datetime | str],
    landing_dir: str,
    time: str = "arrived_at",
) -> Iterator[int]:
    """Publish ``df`` to the new folder ``landing_dir`` one batch at a time, yielding the batch index after each.

    Batches are split on the ``time`` column at ``cutoffs``; a row exactly at a cutoff goes to the later batch.
    """
    folder = Folder(df.sparkSession, landing_dir)
    batch_index_col = sum(
        ((col(time) >= timestamp_literal(cutoff)).cast("int") for cutoff in cutoffs),
        lit(0),
    )
    df.withColumn("delivery", batch_index_col).write.partitionBy("delivery").parquet(
        folder / "_pending"
    )
    for batch_index in range(len(cutoffs) + 1):
        if folder.has(f"_pending/delivery={batch_index}"):
            folder.publish(
                f"_pending/delivery={batch_index}", f"delivery-{batch_index}"
            )
        yield batch_index
