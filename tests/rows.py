"""Factories for synthetic test rows and tables."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tapweave import TicketData
from tapweave.schemas import TABLE_SCHEMAS
from tapweave.settings import FAR_FUTURE

DEFAULT_START_DATE = date(1900, 1, 1)


def _times(moment: str | None) -> dict:
    """Parse the event time and derive the load time and day from it, or use 2025-06-01 if null."""
    event_time = moment and datetime.fromisoformat(moment)
    load_time = event_time or datetime(2025, 6, 1)
    return {"at": event_time, "load_dttm": load_time, "day": load_time.date()}


def make_subway_passage(
    ticket_num: int | None, moment: str | None, **overrides
) -> dict:
    """Build a subway passage row, defaulting to chip `a`, ticket type 1 and station 1."""
    times = _times(moment)
    ticket = {"hash_ticket_uid": "a", "crd_no": ticket_num, "gd_id": 1}
    return {
        "psg_id": 1,
        **ticket,
        "psg_date": times.pop("at"),
        "station_id": 1,
        **times,
        **overrides,
    }


def make_surface_pass(ticket_num: int | None, moment: str | None, **overrides) -> dict:
    """Build a surface pass row, defaulting to ticket type `Day` and route `B1`."""
    times = _times(moment)
    ticket = {"ticket_code": ticket_num, "ticket_type": "Day", "route_no": "B1"}
    return {
        "pass_id": 1,
        **ticket,
        "pass_datetime": times.pop("at"),
        **times,
        **overrides,
    }


def goods(type_id: int, name: str | None, **overrides) -> dict:
    """Build a `ticket_goods` row, marked as the current version by default."""
    return {
        "gd_id": type_id,
        "name": name,
        "valid_from": DEFAULT_START_DATE,
        "day": FAR_FUTURE,
        **overrides,
    }


def make_type_mapping(type_id: int, name: str | None, **overrides) -> dict:
    """Build a `ticket_type_map` row, marked as the current version by default."""
    mapping = {"subway_ticket_type_id": type_id, "public_ticket_type_nm": name}
    return {**mapping, "valid_from": DEFAULT_START_DATE, "day": FAR_FUTURE, **overrides}


def table(spark: SparkSession, alias: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of table `alias`, filling omitted columns with nulls."""
    schema = TABLE_SCHEMAS[alias]
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def make_ticket_data(spark: SparkSession, **tables: Iterable[dict]) -> TicketData:
    """Build `TicketData` from rows keyed by table alias.

    By default, ticket type 1 is named `Basic` and maps to `Day`; all other tables are empty.
    """
    rows = {
        "ticket_goods": [goods(1, "Basic")],
        "ticket_type_map": [make_type_mapping(1, "Day")],
        **tables,
    }
    return TicketData(lambda alias: table(spark, alias, rows.get(alias, [])))
