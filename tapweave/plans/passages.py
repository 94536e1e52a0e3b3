"""Row-level subway feed transformations: preparation for downstream jobs and ticket enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.operators.figures import TIMESTAMP_STAT_COLUMNS, with_timestamp_stats
from tapweave.operators.filters import filter_current_versions
from tapweave.operators.joins import as_lookup
from tapweave.schemas import SUBWAY_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import SUBWAY_RENAMES, TicketData


def rename_passage_columns(data: TicketData) -> DataFrame:
    """Return the passages with their three ticket columns renamed to the shared column names."""
    return data.table("subway_passages").withColumnsRenamed(SUBWAY_RENAMES)


def prepare_passages(data: TicketData) -> DataFrame:
    """Rename passage columns and drop exact duplicates. A row redelivered later is not an exact duplicate."""
    return rename_passage_columns(data).distinct()


def label_passages(data: TicketData) -> DataFrame:
    """Return one row per passage and combination of its type's current subway and surface names.

    Null names are included even though they can never link. Passages are deduplicated before the
    name joins fan out the rows.
    """
    type_map = filter_current_versions(
        data.table("ticket_type_map"), data.current_version
    )
    surface_names = type_map.select(
        F.col("subway_ticket_type_id").alias("ticket_type_id"), "public_ticket_type_nm"
    )
    columns = ["psg_id", *NUMBER_TYPE_KEY, "psg_date"]
    return (
        rename_passage_columns(data)
        .select(*columns)
        .distinct()
        .join(data.subway_names, "ticket_type_id")
        .join(as_lookup(surface_names), "ticket_type_id")
        .select(*columns, "subway_ticket_type_nm", "public_ticket_type_nm")
    )


def passages_with_figures(data: TicketData) -> DataFrame:
    """Enrich each passage with its ticket's first and last timestamps and distinct timestamp count."""
    columns = ["psg_id", *SUBWAY_TICKET_KEY, "moment"]
    enriched = with_timestamp_stats(data.subway.select(*columns), SUBWAY_TICKET_KEY)
    return enriched.select(*columns, *TIMESTAMP_STAT_COLUMNS).withColumnRenamed(
        "moment", "psg_date"
    )
