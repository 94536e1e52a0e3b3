"""Warehouse table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING = StringType()

SUBWAY = "subway"
SURFACE = "surface"

# A subway ticket is keyed by chip hash, printed number and type. Surface validators do not read
# the chip, so the feeds are joined on the number and either operator's identifier for the type.
SUBWAY_TICKET_KEY = ["hash_ticket_uid", "ticket_num", "ticket_type_id"]
SURFACE_TICKET_KEY = ["ticket_num", "public_ticket_type_nm"]
NUMBER_TYPE_KEY = ["ticket_num", "ticket_type_id"]
LINK_KEY = [*SUBWAY_TICKET_KEY, "subway_ticket_type_nm", "public_ticket_type_nm"]
LINK_METRICS = ["min_dt", "max_dt", "relation_cnt"]


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map a schema's column names to their data types, as accepted by `layout`."""
    return {field.name: field.dataType for field in schema}


SUBWAY_PASSAGES_SCHEMA = layout(
    psg_id=BIGINT,
    hash_ticket_uid=STRING,
    crd_serial=STRING,
    crd_no=BIGINT,
    gd_id=BIGINT,
    psg_date=TIMESTAMP_NTZ,
    station_id=BIGINT,
    gate_note=STRING,
    load_dttm=TIMESTAMP_NTZ,
    day=DATE,
)

SURFACE_PASSES_SCHEMA = layout(
    pass_id=BIGINT,
    ticket_code=BIGINT,
    ticket_type=STRING,
    pass_datetime=TIMESTAMP_NTZ,
    route_no=STRING,
    load_dttm=TIMESTAMP_NTZ,
    day=DATE,
)

TICKET_GOODS_SCHEMA = layout(
    gd_id=BIGINT, name=STRING, valid_days=INT, valid_from=DATE, day=DATE
)

TICKET_TYPE_MAP_SCHEMA = layout(
    subway_ticket_type_id=BIGINT,
    public_ticket_type_nm=STRING,
    valid_from=DATE,
    day=DATE,
)

TICKET_RELATIONS_SCHEMA = layout(
    hash_ticket_uid=STRING,
    ticket_num=BIGINT,
    ticket_type_id=BIGINT,
    subway_ticket_type_nm=STRING,
    public_ticket_type_nm=STRING,
    min_dt=DATE,
    max_dt=DATE,
    expire_dt=DATE,
    relation_cnt=INT,
    probability=INT,
    source=STRING,
    period_from_dt=DATE,
    period_to_dt=DATE,
    process_dttm=TIMESTAMP_NTZ,
    day=STRING,
)

PERIOD_EXTRACT_SCHEMA = layout(
    record_no=BIGINT,
    ticket_num=STRING,
    ticket_type_nm=STRING,
    period_from_dt=STRING,
    period_to_dt=STRING,
    remark=STRING,
)

SURFACE_UPLOAD_LINES_SCHEMA = layout(
    line_id=BIGINT, file_name=STRING, line_text=STRING, load_dttm=TIMESTAMP_NTZ
)

LINK_REVIEWS_SCHEMA = layout(
    review_id=BIGINT,
    ticket_num=BIGINT,
    ticket_type_id=BIGINT,
    same_ticket=INT,
    reviewed_dt=DATE,
)

PERIOD_PAYMENTS_SCHEMA = layout(
    payment_id=BIGINT, record_no=BIGINT, amount=INT, paid_dt=DATE
)

TABLE_SCHEMAS = {
    "subway_passages": SUBWAY_PASSAGES_SCHEMA,
    "surface_passes": SURFACE_PASSES_SCHEMA,
    "ticket_goods": TICKET_GOODS_SCHEMA,
    "ticket_type_map": TICKET_TYPE_MAP_SCHEMA,
    "ticket_relations": TICKET_RELATIONS_SCHEMA,
    "period_extract": PERIOD_EXTRACT_SCHEMA,
    "surface_upload_lines": SURFACE_UPLOAD_LINES_SCHEMA,
    "link_reviews": LINK_REVIEWS_SCHEMA,
    "period_payments": PERIOD_PAYMENTS_SCHEMA,
}
FEED_TABLES = ["subway_passages", "surface_passes"]
LINK_SOURCES = [*FEED_TABLES, "ticket_goods", "ticket_type_map"]


def build_link_schema(**extra_columns: DataType) -> StructType:
    """Build a schema from the relation table's link key and metrics, plus `extra_columns`."""
    link_columns = {
        name: TICKET_RELATIONS_SCHEMA[name].dataType for name in LINK_KEY + LINK_METRICS
    }
    return layout(**link_columns, **extra_columns)
