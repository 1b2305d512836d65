"""Skew handling for streams. Stateful queries run without adaptive query execution, so Spark does not split hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.names import quoted
from dunlake.operators.combine import MAX_BROADCAST_ROWS
from dunlake.operators.spreading import measure_keys

IS_NEW_COLUMN = "_is_new"

_NUM_SALTS = 32

# Join fan-out multiplies a key's rows, so the hot-key threshold is low.
_HOT_JOIN_ROWS = 1000


def track_keys(rows: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Aggregate a stream by `keys`. In update mode, `IS_NEW_COLUMN` is true only in the batch where a key first appears.

    `dropDuplicates` would also identify new keys, but it shuffles every row of a hot key to one task, whereas an
    aggregation combines them map-side. In a streaming query, `current_timestamp` is the micro-batch timestamp
    and does not change when the batch is replayed.
    """
    batch_time = F.col("_batch_time")
    timestamped_df = rows.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*map(quoted, keys)).agg(
        (F.min(batch_time) == F.max(batch_time)).alias(IS_NEW_COLUMN), *agg_exprs
    )


def join_static(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a stream to a narrow static table. Broadcast it up to `broadcast_rows` rows; otherwise salt the join."""
    if table.count() <= broadcast_rows:
        return rows.join(F.broadcast(table), key, "left")
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def join_streams_salted(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Inner-join two streams, salting each join key of `rows` across `num_salts` state partitions.

    Salts are random so that duplicate rows are distributed too. The result is still deterministic because each row
    of `right_df` is replicated for every salt. `num_salts` must therefore not increase once a target has state.
    If `rows` is static, such as a stream's persisted batches, its hot keys are known and only those are salted.
    """
    salts_per_key = F.lit(num_salts)
    if not rows.isStreaming:
        salts_per_key = F.when(
            measure_keys(rows, keys, _HOT_JOIN_ROWS).is_crowded, num_salts
        ).otherwise(1)
    all_salts = F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    salted_df = rows.withColumn("_salt", (F.rand() * salts_per_key).cast("int"))
    return salted_df.join(
        right_df.withColumn("_salt", all_salts), [*keys, "_salt"]
    ).drop("_salt")
