"""Ingestion of late-arriving depot files: raw text lines of new surface passes and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import parse_date, parse_moment
from tapweave.functions.text import parse_number
from tapweave.operators.joins import broadcast_if_small
from tapweave.schemas import (
    BIGINT,
    SURFACE_PASSES_SCHEMA,
    SURFACE_UPLOAD_LINES_SCHEMA,
    STRING,
    layout,
    get_column_types,
)
from tapweave.sinks.changed_days import ChangedDays
from tapweave.sinks.table import PartitionedTable, collect_partitions
from tapweave.workspace import materialize

# The comma-separated fields of a line, in order. Each file starts with a header of these names.
FIELDS = ["pass_id", "ticket_code", "ticket_type", "pass_datetime", "route_no", "day"]
REQUIRED_FIELDS = {"pass_id", "day"}
PARSERS = {
    "pass_id": parse_number,
    "ticket_code": parse_number,
    "pass_datetime": parse_moment,
    "day": parse_date,
}

OK = "ok"
UPLOADED_PASSES = layout(
    line_id=BIGINT,
    file_name=STRING,
    **get_column_types(SURFACE_PASSES_SCHEMA),
    load_id=STRING,
)
REJECTED_LINES = layout(
    **get_column_types(SURFACE_UPLOAD_LINES_SCHEMA), status=STRING, load_id=STRING
)


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` and, where that is `ok`, its six typed fields.

    Values are not unquoted or trimmed. Empty fields become null, and malformed lines never fail
    the job.
    """
    parts = F.split("line_text", ",", limit=len(FIELDS) + 1)
    raw_fields = {
        name: F.nullif(F.get("parts", i), F.lit("")) for i, name in enumerate(FIELDS)
    }
    typed_fields = {
        **raw_fields,
        **{name: parse(raw_fields[name]) for name, parse in PARSERS.items()},
    }
    return (
        lines.withColumn("parts", parts)
        .withColumns(typed_fields)
        .withColumn("status", _validation_status(raw_fields))
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in FIELDS}
        )
        .drop("parts")
    )


def store_uploads(
    lines: DataFrame, target: str, quarantine_target: str, load_id: str
) -> DataFrame:
    """Write valid lines to a typed table and quarantine the rest with their raw text.

    Both tables are partitioned by `load_id`, and a rerun overwrites its partition.

    Returns:
        Every line's `status` and typed fields, as stored.
    """
    spark = lines.sparkSession
    parsed_df = materialize(parse_upload_lines(lines), "upload-lines")
    passes = PartitionedTable.open(spark, target, UPLOADED_PASSES, "load_id", "Parquet")
    valid_df = parsed_df.where(F.col("status") == OK)
    passes.replace_partition(load_id, valid_df.drop("line_text", "status"))
    return (
        passes.read([load_id])
        .withColumn("status", F.lit(OK))
        .unionByName(
            _write_quarantine(parsed_df, quarantine_target, load_id),
            allowMissingColumns=True,
        )
        .select("line_id", "file_name", "status", *FIELDS)
    )


def merge_uploads(
    lines: DataFrame,
    target: str,
    quarantine_target: str,
    load_id: str,
    changes: ChangedDays | None = None,
) -> DataFrame:
    """Upsert uploads into the day-partitioned surface feed, and return the whole feed.

    Per `pass_id`, the valid line with the highest `line_id` replaces all stored rows, even those
    in other partitions. Only days that gain or lose a row are rewritten and logged in `changes`.
    The upsert is idempotent, including after an interrupted run.
    """
    parsed_df = materialize(parse_upload_lines(lines), "upload-lines")
    _write_quarantine(parsed_df, quarantine_target, load_id)
    latest_df = (
        parsed_df.where(F.col("status") == OK)
        .groupBy("pass_id")
        .agg(
            F.max_by(F.struct(*SURFACE_PASSES_SCHEMA.names), "line_id").alias("winner")
        )
    )
    updates_df = materialize(latest_df.select("winner.*"), "upload-winners")

    feed = PartitionedTable.open(lines.sparkSession, target, SURFACE_PASSES_SCHEMA)
    uploaded_ids = broadcast_if_small(updates_df.select("pass_id"))
    replaced_df = feed.read().join(uploaded_ids, "pass_id", "left_semi")
    changed_days = collect_partitions(
        replaced_df.select("day").union(updates_df.select("day")), "day"
    )
    if changes:
        changes.note(changed_days)
    unchanged_df = feed.read(changed_days).join(uploaded_ids, "pass_id", "left_anti")
    feed.rewrite_partitions(unchanged_df.unionByName(updates_df), covering=changed_days)
    return feed.read()


def _validation_status(raw_fields: dict[str, Column]) -> Column:
    status = (
        F.when(F.coalesce("line_text", F.lit("")) == "", "blank")
        .when(F.col("line_text") == ",".join(FIELDS), "header")
        .when(F.size("parts") != len(FIELDS), "field_count")
    )
    for name in PARSERS:
        needs_value = raw_fields[name].isNotNull() | (name in REQUIRED_FIELDS)
        status = status.when(needs_value & F.col(name).isNull(), f"bad_{name}")
    return status.otherwise(OK)


def _write_quarantine(parsed_df: DataFrame, target: str, load_id: str) -> DataFrame:
    table = PartitionedTable.open(
        parsed_df.sparkSession, target, REJECTED_LINES, "load_id"
    )
    table.replace_partition(
        load_id, parsed_df.where(F.col("status") != OK).drop(*FIELDS)
    )
    return table.read([load_id])
