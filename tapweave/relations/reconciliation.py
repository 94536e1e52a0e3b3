"""Reconcile stored partitions with links recomputed from the current feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.plans.windows import link_by_partition
from tapweave.relations.checks import collect_windows, get_partition_windows
from tapweave.schemas import LINK_METRICS, LINK_KEY
from tapweave.sources.ticket_data import TicketData


def reconcile_relations(data: TicketData) -> DataFrame:
    """Compare each partition with links recomputed over its window and count link keys by outcome.

    A key is `confirmed` if all its stored rows match the recomputed metrics, and `other_figures`
    if not. It is `unsupported` if only in the stored data, and `missing` if only in the new run.
    """
    link_cols = [*LINK_KEY, *LINK_METRICS]
    links = data.table("ticket_relations").select(
        "day", *link_cols, F.lit(True).alias("stored")
    )
    if windows := collect_windows(get_partition_windows(data)):
        links = links.union(
            link_by_partition(data, windows).select(
                "partition", *link_cols, F.lit(False)
            )
        )

    metrics = F.struct(*LINK_METRICS)
    outcome = (
        F.when(F.bool_and("stored"), "unsupported")
        .when(~F.bool_or("stored"), "missing")
        .when(F.min(metrics) == F.max(metrics), "confirmed")
        .otherwise("other_figures")
    )
    outcomes = ["confirmed", "other_figures", "unsupported", "missing"]
    return (
        links.groupBy("day", *LINK_KEY)
        .agg(outcome.alias("outcome"))
        .groupBy("day")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    )
