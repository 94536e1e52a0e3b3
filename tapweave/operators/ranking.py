"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Keep each group's first `count` rows, numbered from 1 in the column `rank`.

    Spark also applies the constant limit in each task before the shuffle, so a large group is
    never shuffled to a single task in full.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.where(F.col(rank) <= count)
