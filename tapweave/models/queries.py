"""Preconfigured models that run on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapweave.date_window import DateWindow
from tapweave.models import anomalies, forecast, lapse, link_probability, segments
from tapweave.reporting_period import REPORT_YEAR, RUN_DATE
from tapweave.sources.ticket_data import TicketData


def link_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each link's probability of being one ticket, training on reviews before March 2026."""
    data = TicketData.from_folder(spark, data_dir)
    return link_probability.link_probabilities(data, reviewed_before=date(2026, 3, 1))


def ticket_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day lapse probability of ticket numbers used in the year's last 30 days."""
    return lapse.lapse_probabilities(
        TicketData.from_folder(spark, data_dir), REPORT_YEAR.last
    )


def ticket_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ticket numbers into four rider segments."""
    return segments.usage_segments(TicketData.from_folder(spark, data_dir))


def station_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily entries per station for the first four weeks after the reporting year."""
    horizon = DateWindow(RUN_DATE, date(2026, 1, 28))
    return forecast.forecast_station_entries(
        TicketData.from_folder(spark, data_dir), horizon
    )


def unusual_ticket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a usage anomaly score for each linked ticket, relative to its ticket type."""
    return anomalies.score_unusual_tickets(TicketData.from_folder(spark, data_dir))
