"""Ticket linking: find subway tickets that were also used on surface transport.

A subway passage matches a surface pass if they share a ticket number and the type map pairs their
types. A row-level join would produce m x n rows per ticket. Since the join condition depends only
on the number and types, all of a ticket's passages match the same passes. Each feed is therefore
read once and aggregated to ticket level before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import date_literal
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.figures import (
    TIMESTAMP_STAT_COLUMNS,
    merge_timestamp_stats,
    merge_labelled_stats,
    labelled_figures,
    aggregate_timestamp_stats,
)
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import join_null_safe
from tapweave.schemas import (
    BIGINT,
    LINK_METRICS,
    LINK_KEY,
    TIMESTAMP_NTZ,
    SUBWAY_TICKET_KEY,
    STRING,
    TICKET_RELATIONS_SCHEMA,
    NUMBER_TYPE_KEY,
    layout,
)
from tapweave.settings import DEFAULT_SOURCE
from tapweave.sources.ticket_data import TicketData

SUMMARY_KEY_TYPES = {
    "feed": STRING,
    "hash_ticket_uid": STRING,
    "ticket_num": BIGINT,
    "ticket_type_id": BIGINT,
    "public_ticket_type_nm": STRING,
}
SUMMARY_KEY = list(SUMMARY_KEY_TYPES)
SUMMARY_SCHEMA = layout(
    **SUMMARY_KEY_TYPES,
    first_moment=TIMESTAMP_NTZ,
    last_moment=TIMESTAMP_NTZ,
    moment_cnt=BIGINT,
)


def link_tickets(data: TicketData) -> DataFrame:
    """Return one row per linked ticket, subway name and surface name under which it was used.

    `min_dt` and `max_dt` are the ticket's first and last usage dates in either feed, and
    `relation_cnt` is the sum of the two feeds' distinct timestamp counts. Metrics are computed per
    ticket and repeated on each of its rows. Duplicate input rows do not affect the result.
    """
    links = join_ticket_aggregates(
        aggregate_subway_tickets(data), aggregate_surface_tickets(data.typed_surface)
    )
    return with_subway_names(links, data).select(*LINK_KEY, *LINK_METRICS)


def link_from_summaries(summaries: DataFrame, data: TicketData) -> DataFrame:
    """Link tickets from stored feed summaries (`SUMMARY_SCHEMA`) instead of raw rows.

    A summary with a null surface name holds statistics for one `feed` and ticket, over timestamps
    that no other summary of that ticket covers. A summary with a name records that the name was used.
    """
    valid_summaries = summaries.where(all_not_null(*NUMBER_TYPE_KEY))
    subway = merge_timestamp_stats(
        valid_summaries.where(on_subway()), SUBWAY_TICKET_KEY
    )
    surface_summaries = valid_summaries.where(on_surface())
    surface = merge_labelled_stats(
        surface_summaries, NUMBER_TYPE_KEY, "public_ticket_type_nm"
    )
    return with_subway_names(join_ticket_aggregates(subway, surface), data).select(
        *LINK_KEY, *LINK_METRICS
    )


def filter_linkable_passages(data: TicketData) -> DataFrame:
    """Filter to passages with a ticket number and a current type to avoid shuffling unlinkable rows."""
    passages = data.subway.where(all_not_null("ticket_num"))
    return passages.join(data.current_types, "ticket_type_id", "left_semi")


def aggregate_subway_tickets(data: TicketData) -> DataFrame:
    """Compute timestamp statistics for each subway ticket."""
    return aggregate_timestamp_stats(filter_linkable_passages(data), SUBWAY_TICKET_KEY)


def aggregate_surface_tickets(typed_passes: DataFrame) -> DataFrame:
    """Return one row per ticket number, subway type and surface name, with statistics across all names."""
    return labelled_figures(typed_passes, NUMBER_TYPE_KEY, "public_ticket_type_nm")


def join_ticket_aggregates(
    subway: DataFrame, surface: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join the subway and surface aggregates and merge their statistics into link metrics.

    Neither side may contain null ticket numbers or types. A number can have very many chips, so
    the join is written so that adaptive query execution can split skewed partitions.
    """
    renames = {name: f"surface_{name}" for name in TIMESTAMP_STAT_COLUMNS}
    joined = join_null_safe(
        subway, surface.withColumnsRenamed(renames), [*NUMBER_TYPE_KEY, *also_on]
    )
    metric_exprs = {
        "min_dt": F.least("first_moment", "surface_first_moment").cast("date"),
        "max_dt": F.greatest("last_moment", "surface_last_moment").cast("date"),
        "relation_cnt": (F.col("moment_cnt") + F.col("surface_moment_cnt")).cast("int"),
    }
    return joined.withColumns(metric_exprs).drop(*renames, *renames.values())


def with_subway_names(links: DataFrame, data: TicketData) -> DataFrame:
    """Join each link to its type's current subway names, producing one row per name."""
    return links.join(data.subway_names, "ticket_type_id")


def with_period(df: DataFrame, window: DateWindow) -> DataFrame:
    """Add the bounds of the run's window as `period_from_dt` and `period_to_dt`."""
    return df.withColumns(
        {
            "period_from_dt": date_literal(window.first),
            "period_to_dt": date_literal(window.last),
        }
    )


def with_run_constants(df: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add the columns that are constant within a run. The `day` partition is the period end date."""
    return df.withColumns(
        {
            "expire_dt": F.lit(None).cast("date"),
            "probability": F.lit(1),
            "source": F.lit(source),
            "process_dttm": F.localtimestamp(),
            "day": F.col("period_to_dt").cast("string"),
        }
    )


def to_relation_schema(links: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Convert links that have period columns to the relation table's 15-column schema."""
    return with_run_constants(links, source).select(*TICKET_RELATIONS_SCHEMA.names)
