"""Streams end in the batch result, whatever the batches, their order and the stops in between."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from hydrostar.plans.warehouse.load import LOADED
from hydrostar.sources.schema import FACT_CONSUMPTION
from hydrostar.streaming import expected_sql as sql
from hydrostar.streaming import faults, readings
from hydrostar.streaming.runner import Pace
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    name_of,
    run_query,
    collect_rows,
)
from tests.tables import add_file, make_edge_case_rows, write_tables


@pytest.fixture
def stop_after_first_batch(monkeypatch):
    """Let a stream finish its writes, then kill it before Spark records the batch as done."""

    def stopping(job, *arguments):
        module = faults if job.__module__ == faults.__name__ else readings
        run_stream = module.run_stream

        def run_and_die(rows, store, name, pace, apply):
            def apply_and_die(batch, label):
                apply(batch, label)
                raise RuntimeError("stopped on purpose")

            run_stream(rows, store, name, pace, apply_and_die)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(module, "run_stream", run_and_die)
            job(*arguments)

    return stopping


@pytest.mark.parametrize(
    ("job", "streamed", "expected"),
    [
        (readings.stream_fact_consumption, ["reading"], sql.READING_VALIDATION_RESULTS),
        (
            readings.stream_monthly_consumption,
            ["reading_change"],
            sql.CURRENT_MONTHLY_CONSUMPTION,
        ),
        (readings.stream_anomaly_alerts, ["reading_change"], sql.ANOMALY_ALERTS),
        (readings.stream_meter_state, ["reading"], sql.METER_STATES),
        (readings.stream_upload_rates, ["reading_upload"], sql.UPLOAD_RATES),
        (faults.stream_open_faults, ["fault_change"], sql.OPEN_FAULTS),
        (faults.stream_fault_bursts, ["fault"], sql.FAULT_BURSTS),
        (
            faults.stream_readings_after_faults,
            ["fault", "reading"],
            sql.READINGS_AFTER_FAULTS,
        ),
    ],
    ids=name_of,
)
def test_stream_ends_in_the_batch_result(
    spark, tmp_path, store, stop_after_first_batch, job, streamed, expected
):
    rows = make_edge_case_rows()
    early = {name: rows[name][::2] for name in streamed}
    source = write_tables(tmp_path / "source", **{**rows, **early})
    stop_after_first_batch(job, spark, source, store)
    for name in streamed:
        add_file(source, name, rows[name][1::2])
        result = job(spark, source, store, Pace(files_per_batch=1))
    assert run_query(source, expected)
    assert_matches_sql(result, source, expected)


def test_a_stop_between_fact_and_quarantine_loses_nothing(
    spark, sample_data, store, stop_before
):
    folder = sample_data / "sf0.001"
    with stop_before("quarantine_reading"):
        readings.stream_fact_consumption(spark, folder, store)
    result = readings.stream_fact_consumption(spark, folder, store)
    assert_matches_sql(result, folder, sql.READING_VALIDATION_RESULTS)
    assert_gapless(store[FACT_CONSUMPTION].read(), "fact_id")


def test_the_fact_stream_refuses_a_table_that_was_loaded_in_batch(
    spark, small_town, store
):
    store[FACT_CONSUMPTION].replace(FACT_CONSUMPTION.empty(spark), LOADED)
    with pytest.raises(ValueError, match="loaded in batch"):
        readings.stream_fact_consumption(spark, small_town, store)


def test_a_running_stream_takes_in_files_until_it_is_stopped(spark, tmp_path, store):
    source = write_tables(tmp_path / "source", reading=[(1, 7, "2024-02-01", 20, 2)])
    add_file(tmp_path, "reading", [(2, 7, "2024-01-01", 10, 1)])

    def wait_for(state):
        deadline = time.monotonic() + 120
        table = store[readings.METER_STATE]
        while collect_rows(table.read().select("last_reading_id", "reading_count")) != [
            state
        ]:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        pace = Pace(every="200 milliseconds", state_partitions=2)
        job = pool.submit(readings.stream_meter_state, spark, source, store, pace)
        try:
            wait_for((1, 1))
            late = source / "reading.parquet" / "late.parquet"
            late.hardlink_to(tmp_path / "reading.parquet" / "part-000.parquet")
            wait_for((1, 2))
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
