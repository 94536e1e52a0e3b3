"""Warehouse tables, and views of them with the canonical column names used by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.operators.filters import filter_current_versions, all_not_null
from tapweave.operators.joins import as_lookup
from tapweave.operators.slices import find_hot_keys
from tapweave.schemas import FEED_TABLES, SUBWAY, SURFACE
from tapweave.settings import FAR_FUTURE, Settings
from tapweave.sources.catalog import read_parquet_table, read_tables

# Map each transit operator's ticket columns to their canonical names.
SUBWAY_RENAMES = {
    "crd_serial": "ticket_uid",
    "crd_no": "ticket_num",
    "gd_id": "ticket_type_id",
}
SURFACE_RENAMES = {"ticket_code": "ticket_num", "ticket_type": "public_ticket_type_nm"}


def to_surface_column_names(df: DataFrame) -> DataFrame:
    """Rename canonical columns back to their source names in the surface feed."""
    renames = {canonical: source for source, canonical in SURFACE_RENAMES.items()}
    return df.withColumnsRenamed({**renames, "moment": "pass_datetime"})


class TicketData:
    """Source tables, resolved lazily by alias. Feeds may be batch or streaming DataFrames."""

    def __init__(
        self, resolve: Callable[[str], DataFrame], current_version: date = FAR_FUTURE
    ):
        self._resolve = cache(resolve)
        self.current_version = current_version

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, current_version: date = FAR_FUTURE
    ) -> TicketData:
        """Read tables from `<data_dir>/<alias>.parquet`."""
        return cls(
            lambda alias: read_parquet_table(spark, data_dir, alias), current_version
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, settings: Settings, required: Iterable[str] = ()
    ) -> TicketData:
        """Read the catalog tables in `settings`, failing fast if a `required` one is missing."""
        tables = read_tables(
            spark, {alias: settings.table_name(alias) for alias in required}
        )
        data = cls(
            lambda alias: spark.table(settings.table_name(alias)),
            settings.current_version,
        )
        return data.replacing(tables)

    def table(self, alias: str) -> DataFrame:
        """Return a table with its source column names."""
        return self._resolve(alias)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> TicketData:
        """Return a copy with the given tables replaced."""
        return TicketData(
            lambda alias: overrides[alias] if alias in overrides else self.table(alias),
            self.current_version,
        )

    def with_feeds(self, resolve_feed: Callable[[str], DataFrame]) -> TicketData:
        """Return a copy with each feed replaced by `resolve_feed(alias)`."""
        return TicketData(
            lambda alias: (
                resolve_feed(alias) if alias in FEED_TABLES else self.table(alias)
            ),
            self.current_version,
        )

    def where(self, condition: Column) -> TicketData:
        """Return a copy with both feeds filtered by a condition on their common columns."""
        return self.with_feeds(lambda alias: self.table(alias).where(condition))

    def within(self, window: DateWindow) -> TicketData:
        """Return a copy with both feeds filtered to the service days in `window`."""
        return self.where(window.contains("day"))

    def without_copies(self) -> TicketData:
        """Return a copy with exact duplicate rows removed from both feeds."""
        return self.with_feeds(lambda alias: self.table(alias).distinct())

    @cached_property
    def subway(self) -> DataFrame:
        """Subway passages with `feed`, `ticket_num`, `ticket_type_id` and `moment`."""
        renames = {**SUBWAY_RENAMES, "psg_date": "moment"}
        passages_df = self.table("subway_passages").withColumnsRenamed(renames)
        return passages_df.withColumn("feed", F.lit(SUBWAY))

    @cached_property
    def surface(self) -> DataFrame:
        """Surface passes with `feed`, `ticket_num`, `public_ticket_type_nm` and `moment`."""
        renames = {**SURFACE_RENAMES, "pass_datetime": "moment"}
        passes_df = self.table("surface_passes").withColumnsRenamed(renames)
        return passes_df.withColumn("feed", F.lit(SURFACE))

    @cached_property
    def feeds(self) -> DataFrame:
        """Union of both feeds. Columns missing from a feed are filled with nulls."""
        return self.subway.unionByName(self.surface, allowMissingColumns=True)

    @cached_property
    def busy_number(self) -> Column:
        """Whether `ticket_num` is a hot key in the feeds. First access triggers a Spark job."""
        return find_hot_keys(self.feeds, "ticket_num")

    @cached_property
    def rides(self) -> DataFrame:
        """One row per distinct feed, ticket number and timestamp, excluding nulls."""
        valid_df = self.feeds.where(all_not_null("ticket_num", "moment"))
        return valid_df.select("feed", "ticket_num", "moment").distinct()

    @cached_property
    def goods_versions(self) -> DataFrame:
        """Full version history of the subway ticket types."""
        renames = {"gd_id": "ticket_type_id", "name": "subway_ticket_type_nm"}
        goods_df = self.table("ticket_goods").withColumnsRenamed(renames)
        return goods_df.where(all_not_null("ticket_type_id"))

    @cached_property
    def pairing_versions(self) -> DataFrame:
        """Full version history of the subway-to-surface type mappings, excluding null keys."""
        type_map_df = self.table("ticket_type_map")
        mappings_df = type_map_df.withColumnRenamed(
            "subway_ticket_type_id", "ticket_type_id"
        )
        return mappings_df.where(
            all_not_null("ticket_type_id", "public_ticket_type_nm")
        )

    @cached_property
    def current_goods(self) -> DataFrame:
        """Current versions of the subway ticket types."""
        return filter_current_versions(self.goods_versions, self.current_version)

    @cached_property
    def current_types(self) -> DataFrame:
        """Lookup of the ticket type IDs that have a current row in `ticket_goods`."""
        return as_lookup(self.current_goods.select("ticket_type_id"))

    @cached_property
    def subway_names(self) -> DataFrame:
        """Lookup from ticket type ID to its current subway type names."""
        return as_lookup(
            self.current_goods.select("ticket_type_id", "subway_ticket_type_nm")
        )

    @cached_property
    def pairings(self) -> DataFrame:
        """Many-to-many lookup from ticket type ID to its current surface type names."""
        current_df = filter_current_versions(
            self.pairing_versions, self.current_version
        )
        return as_lookup(current_df.select("ticket_type_id", "public_ticket_type_nm"))

    @cached_property
    def named_subway(self) -> DataFrame:
        """Subway passages with a ticket number, one row per mapped surface type name."""
        return self.subway.where(all_not_null("ticket_num")).join(
            self.pairings, "ticket_type_id"
        )

    @cached_property
    def typed_surface(self) -> DataFrame:
        """Surface passes with a ticket number, one row per mapped subway type."""
        return self.surface.where(all_not_null("ticket_num")).join(
            self.pairings, "public_ticket_type_nm"
        )

    @cached_property
    def typed_feeds(self) -> DataFrame:
        """Both feeds keyed by ticket number and subway type, so matching rows group together."""
        subway_df = self.subway.where(all_not_null("ticket_num", "ticket_type_id"))
        return subway_df.unionByName(self.typed_surface, allowMissingColumns=True)

    @cached_property
    def paired_feeds(self) -> DataFrame:
        """Both feeds keyed by ticket number, subway type and surface type name."""
        return self.named_subway.unionByName(
            self.typed_surface, allowMissingColumns=True
        )
