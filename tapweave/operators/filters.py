"""Row filters that support predicate pushdown."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.settings import FAR_FUTURE


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it is pushed down."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def filter_current_versions(
    versions: DataFrame, sentinel_date: date = FAR_FUTURE
) -> DataFrame:
    """Keep the rows of a versioned table whose end date, `day`, is the far-future sentinel."""
    return versions.where(F.col("day") == date_literal(sentinel_date))


def filter_text_equals(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows where `column` equals `text`, without trimming or parsing. Nulls never match."""
    return df.where(F.col(column) == text)
