"""Report tickets dropped by the link's inner joins, each with the first applicable reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import as_lookup, join_null_safe
from tapweave.schemas import SUBWAY_TICKET_KEY, SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData, to_surface_column_names

TYPE_COLUMN = "ticket_type_id"
NAME_COLUMN = "public_ticket_type_nm"


def unlinked_subway_tickets(data: TicketData) -> DataFrame:
    """Return unlinked subway tickets with the reason and their distinct passage count."""
    surface_candidates = _get_link_candidates(
        data.surface.join(data.pairings, NAME_COLUMN, "left"), TYPE_COLUMN
    )
    tickets = (
        data.subway.groupBy(*SUBWAY_TICKET_KEY)
        .agg(F.count_distinct("psg_id").alias("passages"))
        .transform(_flag_dimension_match, "goods", data.current_goods, TYPE_COLUMN)
        .transform(_flag_dimension_match, "map", data.pairings, TYPE_COLUMN)
        .transform(join_null_safe, surface_candidates, ["ticket_num"], "left")
    )
    reason = (
        F.when(~all_not_null(*NUMBER_TYPE_KEY), "null_key")
        .when(_is_missing_from("goods"), "no_goods")
        .when(_is_missing_from("map"), "no_map")
        .when(~all_not_null("partners"), "no_surface_pass")
        .when(~F.array_contains("partners", F.col(TYPE_COLUMN)), "type_mismatch")
    )
    classified_tickets = tickets.select(
        *SUBWAY_TICKET_KEY, reason.alias("reason"), "passages"
    )
    return classified_tickets.where(all_not_null("reason"))


def unlinked_surface_tickets(data: TicketData) -> DataFrame:
    """Return unlinked surface tickets with the reason and their distinct pass count."""
    linkable_types = as_lookup(
        data.pairings.join(data.current_types, TYPE_COLUMN, "left_semi")
    )
    subway_candidates = _get_link_candidates(
        data.subway.join(linkable_types, TYPE_COLUMN, "left"), NAME_COLUMN
    )
    tickets = (
        data.surface.groupBy(*SURFACE_TICKET_KEY)
        .agg(F.count_distinct("pass_id").alias("passes"))
        .transform(_flag_dimension_match, "map", data.pairings, NAME_COLUMN)
        .transform(_flag_dimension_match, "goods", linkable_types, NAME_COLUMN)
        .transform(join_null_safe, subway_candidates, ["ticket_num"], "left")
    )
    reason = (
        F.when(~all_not_null(*SURFACE_TICKET_KEY), "null_key")
        .when(_is_missing_from("map"), "unknown_type")
        .when(_is_missing_from("goods"), "no_goods")
        .when(~all_not_null("partners"), "no_subway_passage")
        .when(~F.array_contains("partners", F.col(NAME_COLUMN)), "type_mismatch")
    )
    classified_tickets = tickets.select(
        *SURFACE_TICKET_KEY, reason.alias("reason"), "passes"
    )
    return to_surface_column_names(classified_tickets.where(all_not_null("reason")))


def _get_link_candidates(other_feed: DataFrame, candidate_col: str) -> DataFrame:
    """Collect the type IDs or names that each ticket number in the other feed could link to.

    The values come from the type mapping, which bounds the size of each array.
    """
    candidates = (
        other_feed.where(all_not_null("ticket_num"))
        .select("ticket_num", candidate_col)
        .distinct()
    )
    return candidates.groupBy("ticket_num").agg(
        F.collect_list(candidate_col).alias("partners")
    )


def _flag_dimension_match(
    tickets: DataFrame, place: str, dimension: DataFrame, key: str
) -> DataFrame:
    """Add an `in_<place>` flag: true if the ticket's `key` exists in `dimension`, else null."""
    lookup = as_lookup(dimension.select(key, F.lit(True).alias(f"in_{place}")))
    return join_null_safe(tickets, lookup, [key], "left")


def _is_missing_from(place: str) -> Column:
    return F.col(f"in_{place}").isNull()
