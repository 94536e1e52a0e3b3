"""Link subway and surface rides made with the same ticket, on Apache Spark."""

from tapweave.date_window import DateWindow
from tapweave.plans.link import link_tickets
from tapweave.settings import Settings
from tapweave.sources.ticket_data import TicketData

__all__ = ["DateWindow", "Settings", "TicketData", "link_tickets"]
