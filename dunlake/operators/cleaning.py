"""Bronze-to-Silver cleaning, using either a table's declared rules or schema-agnostic ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from dunlake.functions.dates import parse_date
from dunlake.functions.money import total
from dunlake.functions.names import lower_name, quoted, snake_name
from dunlake.functions.text import normalize_code, trim_text
from dunlake.tables import TableSpec


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with `rename_fn`, failing fast on name collisions rather than at write time."""
    new_names = [rename_fn(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(new_names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Column names collide after renaming: {', '.join(collisions)}"
        )
    return df if new_names == df.columns else df.toDF(*new_names)


def has_keys(keys: Iterable[str]) -> Column:
    """Return whether all key columns are non-null."""
    return reduce(and_, [F.col(key).isNotNull() for key in keys], F.lit(True))


def clean_to_silver(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean an extract or stream for Silver: drop rows missing required keys, parse the date and normalise codes.

    Duplicate rows and IDs are kept, as are rows with an unparseable date. No shuffle is required.
    """
    rules = dict.fromkeys(spec.codes, normalize_code) | dict.fromkeys(
        spec.labels, trim_text
    )
    if spec.date:
        rules[spec.date] = parse_date
    valid_df = rename_columns(raw, snake_name).filter(has_keys(spec.required))
    return valid_df.withColumns(
        {name: rule(F.col(name)) for name, rule in rules.items()}
    )


def clean_generic(
    raw: DataFrame, observation: Observation | None = None, partitioned: bool = False
) -> DataFrame:
    """Lowercase and strip the column names, and drop exact duplicate rows.

    Nulls compare equal and strings compare exactly. Values are unchanged. If given, `observation` records `rows_in`.
    The metric is collected after the shuffle, so a retried map task cannot double-count.

    Input that is already `partitioned` by one of its columns needs no shuffle. Without an observation, it is deduplicated
    with a single sort, whereas `distinct` would build both a partial and a final hash table in the same task.
    """
    renamed_df = rename_columns(raw, lower_name)
    # The leading space avoids collisions, since the other column names have been stripped.
    temp_col = " copies"
    if observation is None and partitioned:
        dedup_window = Window.partitionBy(*map(quoted, renamed_df.columns)).orderBy(
            F.lit(1)
        )
        return (
            renamed_df.withColumn(temp_col, F.row_number().over(dedup_window))
            .filter(F.col(temp_col) == 1)
            .drop(temp_col)
        )
    if observation is None:
        return renamed_df.distinct()
    counts_df = renamed_df.groupBy(*map(quoted, renamed_df.columns)).agg(
        F.count("*").alias(temp_col)
    )
    return counts_df.observe(observation, total(temp_col).alias("rows_in")).drop(
        temp_col
    )
