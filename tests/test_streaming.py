"""Streaming tests with synthetic out-of-order data and failures between a micro-batch's writes."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    day,
    get_executed_plan,
    collect_rows,
    stopped_before_publishing,
    table,
    collect_values,
)
from wastetrail.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from wastetrail.streaming import feed, ingest, monitors, revisions
from wastetrail.streaming.feed import StreamConsumer, replay_table, read_folder_stream

AMOUNT = "transfer_amount_kg"
DEFAULT_RECORD = {
    "country": "USA",
    "reporting_year": 2019,
    "national_facility_id": "f",
    "national_substance_id": "s",
    "reliability_score": 1,
}


class LandingDirectory:
    """Landing directory for one input table. Each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder, name, **defaults):
        self.spark = spark
        self.folder = folder / "inbox"
        self.name = name
        self.shared = defaults
        self.folder.mkdir()

    def deliver(self, *rows):
        arrow_table = table(self.spark, self.name, rows, **self.shared).toArrow()
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        return read_folder_stream(
            self.spark, str(self.folder), self.name, files_per_batch=1
        )


@pytest.mark.parametrize(("batch_rows", "batches"), [("1000", 3), ("2", 5)])
@pytest.mark.parametrize("stored_as", ["one file", "a folder"])
def test_stored_table_is_fully_replayed_in_multiple_batches(
    spark, workspace, tmp_path, configure, stored_as, batch_rows, batches
):
    configure(feed.BATCH_ROWS_SETTING, batch_rows)
    records_df = table(spark, "staged_records", [DEFAULT_RECORD] * 10)
    path = tmp_path / "staged_records.parquet"
    if stored_as == "one file":
        pq.write_table(records_df.toArrow(), path)
    else:
        records_df.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(str(path))
    sink = Mock(wraps=workspace.table("copy"))
    for _ in range(2):
        stream = replay_table(str(tmp_path), "staged_records", workspace)
        result_df = StreamConsumer(
            "copy", workspace, stream, sink.append, sink.read
        ).catch_up()
        assert (
            collect_rows(result_df) == collect_rows(records_df)
            and sink.append.call_count == batches
        )


def test_only_newer_successful_download_replaces_file(spark, workspace, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "landed_files", source="tri_file")
    consumer = ingest.ingest_tri_files(landing_dir.stream(), workspace)

    def make_download(file_id, year, day_offset, content, status=200):
        request = {
            "file_id": file_id,
            "request_key": f"US_3a_{year}.txt",
            "http_status": status,
        }
        return {**request, "fetched_at": day(day_offset), "content": content}

    def ingest_facility_ids():
        return collect_values(consumer.catch_up(), "national_facility_id")

    landing_dir.deliver(
        make_download(1, 2000, 5, b"h\n\ta\n\tb"), make_download(2, 2001, 5, b"h\n\tc")
    )
    assert ingest_facility_ids() == ["a", "b", "c"]
    landing_dir.deliver(
        make_download(3, 2000, 1, b"h\n\told"),
        make_download(4, 2001, 9, b"h\n\tfailed", 503),
    )
    assert ingest_facility_ids() == ["a", "b", "c"]
    landing_dir.deliver(
        make_download(5, 2000, 6, b"h\n\tnew\n" + b"\t" * 170),
        make_download(6, 2001, 6, b"h"),
    )
    with stopped_before_publishing("workspace/streamed_tri_reports"):
        ingest_facility_ids()
    assert collect_values(consumer.result(), "national_facility_id") == ["a", "b", "c"]
    with stopped_before_publishing("downloads"):
        ingest_facility_ids()
    assert ingest_facility_ids() == ["new"]
    assert collect_rows(workspace.quarantine(), "file_id", "line_no") == [(5, 3)]


def test_redelivered_records_are_deduplicated(spark, workspace, tmp_path, configure):
    configure(feed.STATE_PARTITIONS_SETTING, "3")
    defaults = {
        "national_facility_id": "f",
        "national_substance_id": 1,
        "report_period": "2018/2019",
    }
    defaults["national_transfer_class_name"] = "Off-site"
    landing_dir = LandingDirectory(spark, tmp_path, "npi_transfers", **defaults)
    substances_df = table(spark, "npi_substances", [{"national_substance_id": 1}])
    consumer = ingest.harmonise_npi_stream(
        landing_dir.stream(), substances_df, workspace
    )
    valid_record = {"record_id": 1}
    invalid_record = {"record_id": 2, "basis": "9"}

    landing_dir.deliver(valid_record, valid_record, invalid_record)
    assert collect_values(consumer.catch_up(), "record_id") == [1]
    landing_dir.deliver(
        valid_record, invalid_record, {"record_id": 3, "landed_at": day(-5000)}
    )
    with stopped_before_publishing("quarantine/streamed_npi_records"):
        consumer.catch_up()
    assert collect_values(consumer.catch_up(), "record_id") == [1, 3]
    assert collect_values(workspace.quarantine(), "reason") == ["unknown_basis"]

    # A subsequent batch updates the state store only for its own record IDs.
    landing_dir.deliver(valid_record, {"record_id": 4})
    query = consumer.follow("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated, state.numShufflePartitions) == (
        4,
        1,
        3,
    )


def test_compaction_is_deferred_until_changes_accumulate(spark, workspace, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "staged_records", **DEFAULT_RECORD)
    consumer = revisions.track_revisions(landing_dir.stream(), workspace)

    def ingest_and_count_file_rows(facility_ids, day_offset):
        landing_dir.deliver(
            *(
                {"national_facility_id": str(n), "landed_at": day(day_offset)}
                for n in facility_ids
            )
        )
        assert consumer.catch_up().count() == 50
        files = Path(workspace.root, consumer.name).rglob("part-*")
        return {file: pq.read_metadata(file).num_rows for file in files}

    before = ingest_and_count_file_rows(range(50), day_offset=0)
    after = ingest_and_count_file_rows([7], day_offset=1)
    assert before.items() < after.items() and sum(after.values()) == 51
    assert sum(ingest_and_count_file_rows(range(50), day_offset=2).values()) == 50
    assert sum(collect_values(consumer.result(), "superseded_rows")) == 51


def test_version_can_span_batches_and_is_not_replaced_by_older_version(
    spark, workspace, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path, "staged_records", **DEFAULT_RECORD)
    consumer = revisions.track_revisions(landing_dir.stream(), workspace)

    def process_batch_twice(batch_df, batch_id):
        consumer.on_batch(batch_df, batch_id)
        consumer.on_batch(batch_df, batch_id)

    def ingest_current_versions():
        replay_consumer = StreamConsumer(
            consumer.name,
            workspace,
            consumer.stream,
            process_batch_twice,
            consumer.result,
        )
        return collect_rows(replay_consumer.catch_up().drop(*revisions.TRANSFER_KEY))

    other_year_row = (day(0), 1, None, 0)
    landing_dir.deliver({"landed_at": day(2), AMOUNT: 0.1}, {"reporting_year": 2000})
    assert ingest_current_versions() == [other_year_row, (day(2), 1, 0.1, 0)]
    landing_dir.deliver(
        {"landed_at": day(2), AMOUNT: 0.2}, {"landed_at": day(1), AMOUNT: 9.0}
    )
    with stopped_before_publishing("current_transfers"):
        ingest_current_versions()
    assert ingest_current_versions() == [other_year_row, (day(2), 2, 0.3, 1)]
    landing_dir.deliver({"landed_at": day(3)})
    assert ingest_current_versions() == [other_year_row, (day(3), 1, None, 3)]


@pytest.mark.parametrize(("hot_key_rows", "shuffles"), [("1000", 1), ("5", 2)])
def test_large_change_set_is_shuffled_once_unless_transfer_key_is_skewed(
    spark, workspace, tmp_path, configure, monkeypatch, hot_key_rows, shuffles
):
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure(HOT_KEY_SETTING, hot_key_rows)
    latest_versions_spy = Mock(wraps=revisions._latest_versions)
    monkeypatch.setattr(revisions, "_latest_versions", latest_versions_spy)
    landing_dir = LandingDirectory(spark, tmp_path, "staged_records", **DEFAULT_RECORD)
    consumer = revisions.track_revisions(landing_dir.stream(), workspace)
    null_key_row = dict.fromkeys([*revisions.TRANSFER_KEY, "landed_at"])
    duplicate_row = {"line_id": 1, AMOUNT: 0.1}
    landing_dir.deliver(
        null_key_row,
        duplicate_row,
        duplicate_row,
        *({"reporting_year": n} for n in range(2000, 2010)),
    )
    consumer.catch_up()
    landing_dir.deliver(
        null_key_row,
        *[duplicate_row] * 4,
        {"landed_at": None},
        {"landed_at": day(-1), AMOUNT: 9.0},
    )
    latest_versions_spy.reset_mock()
    current_df = consumer.catch_up()
    assert collect_rows(current_df.drop(*revisions.TRANSFER_KEY)) == [
        (None, 2, None, 0),
        *[(day(0), 1, None, 0)] * 10,
        (day(0), 6, 0.6, 2),
    ]
    plan = get_executed_plan(current_df).partition("Initial Plan")[0]
    assert (latest_versions_spy.call_count, plan.count("Exchange")) == (
        1,
        shuffles,
    ) and "Join" not in plan


def test_yearly_totals_include_arbitrarily_late_records(spark, workspace, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "staged_records", **DEFAULT_RECORD)
    crosswalk_df = table(spark, "class_crosswalk", [])

    def compute_totals():
        result_df = monitors.track_yearly_totals(
            landing_dir.stream(), crosswalk_df, workspace
        ).catch_up()
        return collect_rows(
            result_df, "records", "total_kg", "mean_reliability", "last_landed_at"
        )

    landing_dir.deliver({AMOUNT: -1.0}, {"reliability_score": 2})
    assert compute_totals() == [(2, -1.0, 1.5, day(0))]
    landing_dir.deliver({AMOUNT: 4.0, "reliability_score": 5, "landed_at": day(-5000)})
    with stopped_before_publishing("yearly_totals"):
        compute_totals()
    assert compute_totals() == [(3, 3.0, 5.0, day(0))]


def test_weekly_windows_and_lateness_use_utc(spark, workspace, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "tri_reports", reporting_year=2019)
    new_year, thursday = 214, 213
    landing_dir.deliver(
        *({"landed_at": day(n)} for n in (thursday - 0.01, new_year - 0.01, new_year))
    )
    consumer = monitors.track_weekly_arrivals(landing_dir.stream(), workspace)
    query = consumer.follow("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(consumer.result()) == [
        (day(thursday - 7), 1, 0, 1, 2019),
        (day(thursday), 2, 1, 2, 2019),
    ]


def test_scenario_keeps_earliest_record_when_delivered_out_of_order(
    spark, workspace, tmp_path
):
    scenario = {
        "national_sector_code": 1,
        "national_transfer_class_name": "c",
        AMOUNT: 1.0,
    }
    landing_dir = LandingDirectory(
        spark, tmp_path, "staged_records", **DEFAULT_RECORD, **scenario
    )
    consumer = monitors.track_scenarios(landing_dir.stream(), workspace)
    landing_dir.deliver({"line_id": 1}, {"line_id": 2, "national_sector_code": 2})
    consumer.catch_up()
    landing_dir.deliver(
        {"line_id": 3, "landed_at": day(-1)}, {"line_id": 0, AMOUNT: 0.0}
    )
    with stopped_before_publishing("scenario_changes"):
        consumer.catch_up()
    assert collect_rows(consumer.catch_up(), "line_id", "records") == [(2, 1), (3, 2)]
    assert collect_values(workspace.read("scenario_changes"), "line_id") == [1, 2, 3]
