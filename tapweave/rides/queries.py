"""Predefined travel reports over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.reporting_period import REPORT_YEAR
from tapweave.rides import (
    activity,
    destinations,
    journeys,
    ridership,
    taps,
    transfers,
    validity,
)
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import scratch_path


def linked_ride_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's rides on both networks as a single numbered timeline."""
    return journeys.ride_timeline(TicketData.from_folder(spark, data_dir))


def linked_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticket's rides into end-to-end journeys."""
    return journeys.group_journeys(TicketData.from_folder(spark, data_dir))


def top_tickets_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tickets per type, among those used on both networks."""
    return journeys.top_tickets(TicketData.from_folder(spark, data_dir))


def subway_to_surface_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match surface boardings to the latest subway entry in the preceding 90 minutes."""
    return transfers.transfers_to_surface(TicketData.from_folder(spark, data_dir))


def top_feeder_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feeder routes per station by transfer count."""
    return transfers.top_feeder_routes(TicketData.from_folder(spark, data_dir))


def stop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations and routes by their centrality in the passenger flow graph."""
    return transfers.rank_stops(TicketData.from_folder(spark, data_dir))


def repeated_tap_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate gate taps, dropping repeats less than a minute after a retained tap."""
    return taps.drop_second_taps(TicketData.from_folder(spark, data_dir))


def shared_ticket_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket numbers used at different stations within three minutes."""
    return taps.shared_number_suspects(TicketData.from_folder(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by feed, ISO weekday and hour."""
    return activity.weekday_hour_profile(TicketData.from_folder(spark, data_dir))


def rolling_active_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and linked tickets in the trailing 30 days, per day of the reporting year."""
    return activity.rolling_active_tickets(
        TicketData.from_folder(spark, data_dir), REPORT_YEAR
    )


def ticket_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket number retention, with cohorts defined by month of first use."""
    return activity.cohort_retention(TicketData.from_folder(spark, data_dir))


def rides_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a ticket was used outside all of its sold periods."""
    return validity.rides_outside_periods(TicketData.from_folder(spark, data_dir))


def sold_period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sold period's rides per network, as the basis for revenue allocation."""
    return validity.period_usage(TicketData.from_folder(spark, data_dir))


def station_pair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subway trips by origin and inferred destination."""
    return destinations.station_pair_trips(TicketData.from_folder(spark, data_dir))


def daily_ridership_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily ride count, card count and peak hour per station and route."""
    data = TicketData.from_folder(spark, data_dir)
    return ridership.publish_daily_ridership(data, scratch_path(spark, "ridership"))
