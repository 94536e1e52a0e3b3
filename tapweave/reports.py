"""Registry of reports, keyed by their CLI names."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tapweave.date_window import DateWindow
from tapweave.identity import chips, claims, misreads, patterns
from tapweave.models import anomalies, forecast, lapse, link_probability, segments
from tapweave.plans import evidence, link, passages, variants, windows
from tapweave.quality import coverage, inputs, precision, repairs, unlinked
from tapweave.relations import checks, history, reconciliation
from tapweave.revenue import payments
from tapweave.rides import activity, destinations, journeys, taps, transfers, validity
from tapweave.sketches import distinct_numbers, distributions
from tapweave.sources.ticket_data import TicketData

FORECAST_DAYS = 28

# These reports receive feeds already filtered to the date window.
REPORTS_WITHIN_WINDOW: dict[str, Callable[[TicketData], DataFrame]] = {
    "links": link.link_tickets,
    "links-point-in-time": variants.link_point_in_time,
    "links-loose-names": variants.link_loose_names,
    "links-with-expiry": variants.link_with_expiry,
    "links-estimated": variants.link_with_estimated_counts,
    "links-repaired": repairs.link_repaired,
    "links-recovered-chips": chips.link_with_recovered_chips,
    "pair-counts": evidence.count_pairs,
    "number-spans": evidence.number_spans,
    "prepared-passages": passages.prepare_passages,
    "labelled-passages": passages.label_passages,
    "passages-with-figures": passages.passages_with_figures,
    "unlinked-subway": unlinked.unlinked_subway_tickets,
    "unlinked-surface": unlinked.unlinked_surface_tickets,
    "coverage": coverage.link_coverage,
    "map-suggestions": coverage.suggest_pairings,
    "map-usage": coverage.pairing_usage,
    "version-audit": inputs.audit_dimension_versions,
    "clock-faults": repairs.clock_faults,
    "name-repairs": repairs.name_repairs,
    "link-precision": precision.link_precision,
    "recovered-chips": chips.recover_missing_chips,
    "identity-groups": chips.identity_groups,
    "ambiguous-links": claims.ambiguous_links,
    "one-to-one-links": claims.one_to_one_links,
    "misread-numbers": misreads.misread_candidates,
    "pattern-links": patterns.link_by_travel_pattern,
    "timeline": journeys.ride_timeline,
    "journeys": journeys.group_journeys,
    "top-tickets": journeys.top_tickets,
    "transfers": transfers.transfers_to_surface,
    "feeder-routes": transfers.top_feeder_routes,
    "stop-ranks": transfers.rank_stops,
    "station-pairs": destinations.station_pair_trips,
    "single-taps": taps.drop_second_taps,
    "shared-numbers": taps.shared_number_suspects,
    "weekday-profile": activity.weekday_hour_profile,
    "cohorts": activity.cohort_retention,
    "rides-outside-periods": validity.rides_outside_periods,
    "period-usage": validity.period_usage,
    "feed-overlap": distinct_numbers.estimate_feed_overlap,
    "load-delays": distributions.load_delay_quantiles,
    "heavy-numbers": distributions.heavy_numbers,
    "segments": segments.usage_segments,
    "unusual-tickets": anomalies.score_unusual_tickets,
}


def _changes_since_previous_day(data: TicketData, window: DateWindow) -> DataFrame:
    return windows.link_changes(data, window.shifted(-1), window)


def _link_probabilities(data: TicketData, window: DateWindow) -> DataFrame:
    return link_probability.link_probabilities(
        data.within(window), window.last + timedelta(1)
    )


def _station_forecast(data: TicketData, window: DateWindow) -> DataFrame:
    horizon = DateWindow.ending(window.last + timedelta(FORECAST_DAYS), FORECAST_DAYS)
    return forecast.forecast_station_entries(data.within(window), horizon)


# These reports receive unfiltered tables and decide how far to read beyond the date window.
REPORTS_AROUND_WINDOW: dict[str, Callable[[TicketData, DateWindow], DataFrame]] = {
    "link-changes": _changes_since_previous_day,
    "window-lengths": lambda data, window: windows.compare_window_lengths(
        data, window.last
    ),
    "link-probabilities": _link_probabilities,
    "feed-health": inputs.feed_day_health,
    "rolling-active": activity.rolling_active_tickets,
    "lapse-probabilities": lambda data, window: lapse.lapse_probabilities(
        data, window.last
    ),
    "station-forecast": _station_forecast,
    "relation-audit": lambda data, _: checks.audit_relations(
        data.table("ticket_relations")
    ),
    "snapshot-drift": lambda data, _: history.snapshot_drift(
        data.table("ticket_relations")
    ),
    "reconciliation": lambda data, _: reconciliation.reconcile_relations(data),
    "stale-partitions": lambda data, _: checks.stale_partitions(data),
    "settlement": lambda data, _: payments.compute_operator_settlement(data),
    "payment-faults": lambda data, _: payments.find_payment_anomalies(data),
}

REPORT_NAMES = sorted([*REPORTS_WITHIN_WINDOW, *REPORTS_AROUND_WINDOW])


def build_report(name: str, data: TicketData, window: DateWindow) -> DataFrame:
    """Build the report `name` for the service days in `window`."""
    if name in REPORTS_WITHIN_WINDOW:
        return REPORTS_WITHIN_WINDOW[name](data.within(window))
    return REPORTS_AROUND_WINDOW[name](data, window)
