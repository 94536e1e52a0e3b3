"""Tests for streaming jobs, using edge-case feeds in three batches with a mid-batch failure."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tapweave import DateWindow, TicketData, link_tickets
from tapweave.functions.dates import timestamp_literal
from tapweave.functions.feeds import arrived_within
from tapweave.rides.transfers import transfers_to_surface
from tapweave.schemas import FEED_TABLES, TABLE_SCHEMAS
from tapweave.sinks.csv_files import write_csv
from tapweave.streaming.landing import CsvFilterJob, PassageIngest
from tapweave.streaming.links import FirstLinkNotices, LiveLink
from tapweave.streaming.runner import (
    Pace,
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    stream_feeds,
)
from tapweave.streaming.travel import HourlyTypeLoad, LiveSessions, LiveTransfers
from tests.comparison import (
    assert_rows_equal,
    get_file_mtimes,
    count_scanned_rows,
    fetch_sql_rows,
)
from tests.odd_tables import write_table
from tests.rows import make_subway_passage, make_surface_pass, table, make_ticket_data
from tests.stops import stopping_in

# Batch boundaries fall in the middle of high-traffic nights and differ between the two feeds.
BATCH_END_TIMES = {
    "subway_passages": [
        datetime(2025, 1, 2, 3),
        datetime(2025, 12, 25, 1, 30),
        datetime.max,
    ],
    "surface_passes": [
        datetime(2024, 12, 25, 2),
        datetime(2025, 3, 9, 3),
        datetime.max,
    ],
}
STREAM_CONFIG = Pace(state_partitions=2)


@pytest.fixture
def deliver_all(spark, odd_data, odd_dir, tmp_path) -> Callable[..., DataFrame]:
    """Run a job on each input batch. The second run fails after writing, before Spark commits."""

    def write_batch(batch_index: int) -> None:
        for alias in FEED_TABLES:
            start, end = [datetime.min, *BATCH_END_TIMES[alias]][
                batch_index : batch_index + 2
            ]
            rows = [
                row
                for row in fetch_sql_rows(odd_dir, f"FROM {alias}")
                if start <= row[-2] < end
            ]
            write_table(
                tmp_path / "landing" / alias, alias, rows, f"{batch_index}.parquet"
            )

    def run_all_batches(job: type[StreamJob], *args) -> DataFrame:
        def run_job() -> DataFrame:
            feeds = stream_feeds(spark, odd_data, str(tmp_path / "landing"))
            return job(spark, feeds, str(tmp_path / "job"), *args).run(STREAM_CONFIG)

        write_batch(0)
        run_job()
        write_batch(1)
        with stopping_in(job, "_store", finished=True):
            run_job()
        write_batch(2)
        return run_job()

    return run_all_batches


def drop_late_records(data: TicketData, hours: int) -> TicketData:
    event_time_cols = {"subway_passages": "psg_date", "surface_passes": "pass_datetime"}
    return data.with_feeds(
        lambda alias: data.table(alias)
        .withColumn("moment", F.col(event_time_cols[alias]))
        .where(arrived_within(timedelta(hours=hours)))
        .drop("moment")
    )


@pytest.fixture
def feed_in(spark, tmp_path) -> Callable[..., DataFrame]:
    """Write the given rows of both feeds to the landing folder and run a job on them."""
    batch_counter = count()

    def run_batch(
        job: type[StreamJob], passages: list, passes: list, *args
    ) -> DataFrame:
        filename = f"{next(batch_counter)}.parquet"
        for alias, rows in zip(FEED_TABLES, (passages, passes), strict=True):
            values = [tuple(map(row.get, TABLE_SCHEMAS[alias].names)) for row in rows]
            write_table(tmp_path / "landing" / alias, alias, values, filename)
        feeds = stream_feeds(spark, make_ticket_data(spark), str(tmp_path / "landing"))
        return job(spark, feeds, str(tmp_path / "job"), *args).run(STREAM_CONFIG)

    return run_batch


def get_changed_partitions(folder: Path, mtimes_before: dict[str, int]) -> set[str]:
    changes = get_file_mtimes(folder).items() ^ mtimes_before.items()
    return {Path(path).parent.name for path, _ in changes if path.endswith(".orc")}


def test_links_update_each_batch_and_single_ride_rewrites_one_bucket(
    spark, feed_in, tmp_path
):
    passages = [
        make_subway_passage(ticket_num, "2025-03-01 08:00") for ticket_num in range(40)
    ]
    passes = [
        make_surface_pass(ticket_num, "2025-03-02 08:00") for ticket_num in range(40)
    ]
    new_passages = [make_subway_passage(7, "2025-03-09 08:00")]
    for batch, all_passages in (
        ((passages, passes), passages),
        ((new_passages, []), passages + new_passages),
    ):
        mtimes_before = get_file_mtimes(tmp_path / "job")
        feed_in(LiveLink, *batch, DateWindow.year(2025))
        expected_df = link_tickets(
            make_ticket_data(spark, subway_passages=all_passages, surface_passes=passes)
        )
        stored_df = spark.read.orc(str(tmp_path / "job" / "links"))
        assert_rows_equal(stored_df.drop("bucket"), expected_df.collect())
    assert len(get_changed_partitions(tmp_path / "job", mtimes_before)) == 1


@pytest.mark.parametrize("job", [LiveSessions, LiveTransfers])
def test_late_ride_rewrites_only_its_day_partition(feed_in, tmp_path, job):
    rides = [
        (ticket_num, f"2025-03-0{day}") for ticket_num in (1, 2) for day in (3, 4, 5)
    ]
    passages = [
        make_subway_passage(ticket_num, f"{day} 08:00") for ticket_num, day in rides
    ]
    feed_in(
        job,
        passages,
        [make_surface_pass(ticket_num, f"{day} 09:00") for ticket_num, day in rides],
    )
    mtimes_before = get_file_mtimes(tmp_path / "job")
    late_load = {"load_dttm": datetime(2025, 3, 5, 12)}
    stored_df = feed_in(
        job,
        [
            make_subway_passage(1, "2025-03-04 08:30", **late_load),
            passages[-1] | late_load,
        ],
        [],
    )
    (changed_partition,) = get_changed_partitions(tmp_path / "job", mtimes_before)
    assert changed_partition.endswith("day=2025-03-04") and stored_df.count() == len(
        rides
    )


def test_live_transfers_handle_million_events_in_six_hours(spark, tmp_path):
    step = timedelta(microseconds=43_200)
    start = timestamp_literal(datetime(2025, 3, 1))
    rides_df = spark.range(500_000).select(
        (start + F.lit(step) * F.col("id")).alias("at")
    )
    load_time_expr = "TIMESTAMP_NTZ '2025-03-02' AS load_dttm"
    boarding_time_expr = "at + INTERVAL 0.01 SECOND AS pass_datetime"
    columns_by_feed = {
        "subway_passages": ["1L crd_no", "1L gd_id", "at psg_date"],
        "surface_passes": ["1L ticket_code", "'Day' ticket_type", boarding_time_expr],
    }
    for alias, columns in columns_by_feed.items():
        rides_df.selectExpr(*columns, load_time_expr).write.parquet(
            str(tmp_path / "landing" / alias)
        )
    feeds = stream_feeds(spark, make_ticket_data(spark), str(tmp_path / "landing"))
    transfers_df = LiveTransfers(spark, feeds, str(tmp_path / "job")).run()
    wait_counts_df = transfers_df.groupBy(
        F.col("pass_datetime") - F.col("psg_date")
    ).count()
    assert_rows_equal(wait_counts_df, [(timedelta(milliseconds=10), 500_000)])
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/job/checkpoints/transfers"
    )
    assert (
        state_df.count() > 18
        and state_df.select("partition_id").distinct().count() == 4
    )


def test_transfer_state_row_count_does_not_grow_with_riders(spark, feed_in, tmp_path):
    passages = [
        make_subway_passage(ticket_num, "2025-03-01 08:00")
        for ticket_num in range(1000)
    ]
    passes = [
        make_surface_pass(ticket_num, "2025-03-01 09:00") for ticket_num in range(1000)
    ]
    assert feed_in(LiveTransfers, passages, passes).count() == 1000
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/job/checkpoints/transfers"
    )
    assert state_df.count() <= 32


def test_transfer_spans_batches_and_midnight_in_either_arrival_order(feed_in):
    entered_at = "2025-03-01 23:59"
    boarded_at = "2025-03-02 01:29"
    out_of_window_pass = make_surface_pass(2, f"{boarded_at}:01")
    feed_in(
        LiveTransfers,
        [make_subway_passage(1, entered_at)],
        [make_surface_pass(2, boarded_at), out_of_window_pass],
    )
    transfers_df = feed_in(
        LiveTransfers,
        [make_subway_passage(2, entered_at)],
        [make_surface_pass(1, boarded_at)] * 2,
    )
    timestamps = [datetime.fromisoformat(ts) for ts in (boarded_at, entered_at)]
    assert_rows_equal(
        transfers_df, [(ticket_num, "Day", *timestamps) for ticket_num in (1, 2)]
    )


def test_ingest_scan_prunes_ids_that_cannot_match_batch(spark, feed_in, tmp_path):
    for first_id in (0, 1000):
        ids = range(first_id, first_id + 100)
        feed_in(
            PassageIngest,
            [make_subway_passage(1, f"2025-03-0{1 + n % 2}", psg_id=n) for n in ids],
            [],
        )
    batch = [
        make_subway_passage(1, "2025-03-01", psg_id=2),
        make_subway_passage(1, "2025-03-02", psg_id=5000),
    ]
    job = PassageIngest(spark, make_ticket_data(spark), str(tmp_path / "job"))
    assert (
        count_scanned_rows(job.stored_near(table(spark, "subway_passages", batch)))
        == 50
    )


def test_ingest_shuffles_batch_once(feed_in, monkeypatch):
    plans = []

    def spy_writer(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    monkeypatch.setattr(
        "pyspark.sql.classic.dataframe.DataFrame.write", property(spy_writer)
    )
    passages = [make_subway_passage(1, "2025-03-01", psg_id=n % 50) for n in range(100)]
    assert feed_in(PassageIngest, passages, []).count() == 50
    assert len(re.findall(r"Exchange \w+partitioning", "".join(plans))) == 1


def test_rows_out_of_load_order_are_logged_with_batch_id(feed_in, caplog):
    for day in ("2025-03-20", "2025-03-21", "2025-03-01"):
        feed_in(HourlyTypeLoad, [make_subway_passage(1, f"{day} 08:00")], [])
    assert "batch 2 ignored 1 rows" in caplog.text


def test_emits_one_notification_per_link(deliver_all, odd_dir):
    first_seen_rows = fetch_sql_rows(
        odd_dir,
        """SELECT crd_no, gd_id, ticket_type, min(s.load_dttm), min(p.load_dttm)
           FROM subway_passages s
           JOIN ticket_type_map m ON subway_ticket_type_id = gd_id AND year(m.day) = 9999
           JOIN surface_passes p ON ticket_code = crd_no AND ticket_type = public_ticket_type_nm
           GROUP BY ALL""",
    )
    later_feed = {1: "subway", 0: "both", -1: "surface"}
    expected = [
        (
            *link,
            *sorted([subway_ts, surface_ts]),
            later_feed[(subway_ts > surface_ts) - (subway_ts < surface_ts)],
        )
        for *link, subway_ts, surface_ts in first_seen_rows
    ]
    assert_rows_equal(deliver_all(FirstLinkNotices), expected)


def test_ingests_each_passage_exactly_once(spark, deliver_all, odd_dir, tmp_path):
    deduplicated_query = """
        SELECT * EXCLUDE (load_dttm, day), min(load_dttm), day
        FROM subway_passages WHERE day IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        deliver_all(PassageIngest), fetch_sql_rows(odd_dir, deduplicated_query)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert_rows_equal(
        quarantine_df, fetch_sql_rows(odd_dir, "FROM subway_passages WHERE day IS NULL")
    )


def test_counts_on_time_entries_and_quarantines_others(
    spark, deliver_all, odd_dir, tmp_path
):
    is_on_time = "load_dttm BETWEEN psg_date AND psg_date + INTERVAL 24 HOURS"
    counts_query = f"""
        SELECT date_trunc('hour', psg_date), gd_id, count(DISTINCT psg_id),
            coalesce(gd_id IN (SELECT gd_id FROM ticket_goods WHERE year(day) = 9999), false)
        FROM subway_passages WHERE {is_on_time} GROUP BY 1, 2"""
    assert_rows_equal(
        deliver_all(HourlyTypeLoad), fetch_sql_rows(odd_dir, counts_query)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "set_aside")).select(
        "psg_id"
    )
    quarantine_query = (
        f"SELECT psg_id FROM subway_passages WHERE ({is_on_time}) IS NOT TRUE"
    )
    assert_rows_equal(quarantine_df, fetch_sql_rows(odd_dir, quarantine_query))


def test_live_transfers_match_batch_results(deliver_all, odd_data):
    expected = (
        transfers_to_surface(drop_late_records(odd_data, hours=72))
        .drop("station_id")
        .collect()
    )
    assert_rows_equal(deliver_all(LiveTransfers), expected)


def test_late_rides_merge_sessions(deliver_all, odd_data):
    sessions_by_ticket = defaultdict(list)
    for feed, ticket_num, ts in sorted(
        drop_late_records(odd_data, 72).rides.collect(), key=lambda r: r[2]
    ):
        sessions = sessions_by_ticket[ticket_num]
        if not sessions or ts - sessions[-1]["ended_at"] > timedelta(minutes=90):
            sessions.append(
                {"started_at": ts, "ended_at": None, "subway": 0, "surface": 0}
            )
        sessions[-1]["ended_at"] = ts
        sessions[-1][feed] += 1
    expected = [
        (ticket_num, *session.values())
        for ticket_num, sessions in sessions_by_ticket.items()
        for session in sessions
    ]
    assert_rows_equal(deliver_all(LiveSessions), expected)


def test_reused_batch_is_computed_once(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "landing"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "landing"))
    counts = []
    writer = for_each_batch(
        stream_df.dropDuplicates(), lambda df, _: counts.append(df.union(df).count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert counts == [200]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 100


def test_deduplicate_stream_emits_only_first_occurrence(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    emitted = []

    def collect_batch(batch_df: DataFrame, batch_id: int) -> None:
        emitted.extend((batch_id, row.id) for row in batch_df.collect())

    for batch in ([1, 1, None], [None, 2, 1], [2, 3, 3, 1]):
        input_df = spark.createDataFrame([(row_id,) for row_id in batch], "id int")
        input_df.write.parquet(landing_path, mode="append")
        deduplicated_df = deduplicate_stream(
            spark.readStream.schema("id int").parquet(landing_path)
        )
        writer = for_each_batch(deduplicated_df, collect_batch).option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert Counter(emitted) == Counter([(0, 1), (0, None), (1, 2), (2, 3)])


def test_csv_filter_processes_each_file_once(spark, odd_data, tmp_path: Path):
    records_df = odd_data.table("period_extract")
    for name, condition in (
        ("early", F.col("record_no") < 200),
        ("late", F.col("record_no") >= 200),
    ):
        write_csv(records_df.where(condition), str(tmp_path / "drop" / name))
        job = CsvFilterJob(spark, str(tmp_path / "drop" / "*"), str(tmp_path / "job"))
        output_df = job.run(STREAM_CONFIG)
    unstarted_df = records_df.where(F.col("period_from_dt") == "9999-12-31").replace(
        "", None
    )
    expected = unstarted_df.withColumn(
        "record_no", F.col("record_no").cast("string")
    ).collect()
    assert_rows_equal(output_df, expected)
