"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from stockfeed import streaming
from stockfeed.sources.tables import STOCK_KEY
from stockfeed.streaming import drained_sql
from tests.support.awkward import generate_edge_case_tables
from tests.support.golden import make_change
from tests.support.tables import (
    assert_matches_sql,
    land_file,
    collect_tuple_counts,
    write_tables,
)

KEY = ("100001", "001", "A")

STREAMS = {
    streaming.StyleRegistration: ("shop_exports", drained_sql.APPENDED_STYLES),
    streaming.FirstBarcodes: ("barcodes", drained_sql.FIRST_BARCODES),
    streaming.CurrentStock: ("stock_changes", drained_sql.CURRENT_STOCK),
    streaming.SizeAvailability: ("branch_stock", drained_sql.SIZE_AVAILABILITY),
    streaming.BranchActivity: ("stock_changes", drained_sql.BRANCH_ACTIVITY),
    streaming.SelloutAlerts: ("stock_changes", drained_sql.SELLOUT_ALERTS),
}


def drain_until_stopped(job) -> None:
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.drain()


@pytest.mark.parametrize("job_class", STREAMS)
def test_stream_matches_batch_after_restarts_replays_and_late_files(
    spark, tmp_path, output_dir, job_class
):
    class FailBeforeCommitJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("stopped for the test")

    table, statement = STREAMS[job_class]
    tables = generate_edge_case_tables()
    rows = tables[table]
    data_dir = write_tables(tmp_path / "input", **tables | {table: rows[0::3]})
    job_class(spark, data_dir, output_dir).drain()

    land_file(data_dir, table, rows[1::3])
    drain_until_stopped(FailBeforeCommitJob(spark, data_dir, output_dir))

    land_file(data_dir, table, rows[2::3], days_old=365)
    land_file(data_dir, table, [])
    result_df = job_class(spark, data_dir, output_dir, files_per_batch=1).drain()
    assert_matches_sql(result_df, data_dir, statement)


def test_alert_is_reassigned_to_late_arriving_earlier_change(
    spark, tmp_path, output_dir
):
    def collect_alerts() -> list[tuple]:
        alerts_df = streaming.stream_sellout_alerts(spark, data_dir, output_dir)
        return list(
            collect_tuple_counts(alerts_df.select("change_id", "slot", "alert"))
        )

    on_time_changes = [
        make_change(1, "2019-03-04 09:00", KEY, q11=2),
        make_change(3, "2019-03-04 11:00", KEY, q11=0),
    ]
    data_dir = write_tables(tmp_path / "input", stock_changes=on_time_changes)
    assert collect_alerts() == [(3, 1, "sold_out")]

    land_file(
        data_dir,
        "stock_changes",
        [make_change(2, "2019-03-04 10:00", KEY, q11=2, ly11=2)],
    )
    assert collect_alerts() == [(2, 1, "sold_out")]


def test_running_stream_applies_deletes_and_quarantines_null_keys(
    spark, tmp_path, output_dir
):
    deletion = make_change(2, "2019-03-05", KEY, is_deleted=True)
    data_dir = write_tables(tmp_path / "input", stock_changes=[deletion])
    job = streaming.CurrentStock(spark, data_dir, output_dir)

    def ingest_and_collect_state(*changes: dict) -> list[tuple]:
        land_file(data_dir, "stock_changes", changes)
        # The first call may return early, based on a file listing taken before the file landed.
        query.processAllAvailable()
        query.processAllAvailable()
        return list(collect_tuple_counts(job.result().select(*STOCK_KEY, "q11")))

    query = job.start("100 milliseconds")
    try:
        assert ingest_and_collect_state(make_change(1, "2019-03-04", KEY, q11=5)) == []
        null_key_change = make_change(4, "2019-03-06", ("100001", None, "A"))
        assert ingest_and_collect_state(
            make_change(3, "2019-03-06", KEY, q11=7), null_key_change
        ) == [(*KEY, 7)]
    finally:
        query.stop()
    assert list(collect_tuple_counts(job.quarantined.read().select("change_id"))) == [
        (4,)
    ]
