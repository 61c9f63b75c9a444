"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import re
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    FAMILIES,
    PROGRAMME,
    TOTAL,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    collect_tuples,
    write_tables,
)
from transfer_atlas.runtime import create_local_table
from transfer_atlas.sources.inputs import TERRITORIES
from transfer_atlas.streaming import totals
from transfer_atlas.streaming.indicators import (
    DeliveryIngest,
    MonthlyRiskTotals,
    RevisionsInForce,
    YearlyTrend,
)
from transfer_atlas.streaming.tables import AppendTable, SnapshotTable, UpsertTable
from transfer_atlas.streaming.transactions import (
    DailyWithdrawals,
    RiskAlerts,
    UnclaimedPayments,
)

JOBS = {
    "stream_csv_ingest": DeliveryIngest,
    "stream_latest_revisions": RevisionsInForce,
    "stream_yearly_trend": YearlyTrend,
    "stream_monthly_risk_totals": MonthlyRiskTotals,
    "stream_observed_risk_alerts": RiskAlerts,
    "stream_daily_withdrawals": DailyWithdrawals,
    "stream_unclaimed_payments": UnclaimedPayments,
}
NUM_PARTS = 3


def write_feed_part(job, source_dir, data_dir, part):
    """Write one file to each of the job's feeds, with a random subset of the source rows."""
    for feed in job.feeds:
        table = pq.read_table(feed.location(source_dir))
        row_indices = np.random.default_rng(len(table)).permutation(len(table))[
            part::NUM_PARTS
        ]
        feed_dir = data_dir / f"{feed.name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.take(row_indices), feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(feed_dir / f"part-{part}.parquet")


def write_indicator_file(base_dir, name, rows):
    """Write a file of indicator rows to the feed and return the input data directory."""
    (feed_dir := base_dir / "feeds/indicator_rows.parquet").mkdir(
        parents=True, exist_ok=True
    )
    source_dir = write_tables(base_dir / name, indicator_rows=rows)
    shutil.copy(f"{source_dir}/indicator_rows.parquet", feed_dir / f"{name}.parquet")
    return str(feed_dir.parent)


def make_territory_rows(count, first_line, total):
    """Build synthetic rows for ``count`` territories, all with the same total."""
    return [
        (first_line + i, i, "Vila", 2021, PROGRAMME, TOTAL, total) for i in range(count)
    ]


def count_state_updates(job, data_dir):
    query = job.start(data_dir)
    query.awaitTermination()
    return sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_replay(
    spark, tiny_dir, tmp_path, outputs, name
):
    lookup_dfs = (
        [TERRITORIES.read(spark, tiny_dir)] if JOBS[name] is DailyWithdrawals else []
    )
    failing_job, job = (JOBS[name](outputs, *lookup_dfs) for _ in range(2))
    data_dir = tmp_path / "feeds"

    def save_then_fail(batch_df, batch_id):
        job.save(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the commit")

    failing_job.save = save_then_fail
    write_feed_part(job, tiny_dir, data_dir, 0)
    write_feed_part(job, tiny_dir, data_dir, 1)
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        failing_job.catch_up(str(data_dir), files_per_batch=1)

    write_feed_part(job, tiny_dir, data_dir, 2)
    result = job.catch_up(str(data_dir), files_per_batch=1)
    tolerance = 1e-12 if isinstance(job, YearlyTrend) else 0.0
    assert_same_rows(result, run_reference_sql(name, tiny_dir), tolerance)
    if isinstance(job, DeliveryIngest):
        assert_same_rows(job.loaded.read(), run_reference_sql("csv_ingest", tiny_dir))
        assert_same_rows(
            job.quarantine.read(), run_reference_sql("csv_rejects", tiny_dir)
        )


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path, outputs):
    job = RevisionsInForce(outputs)
    data_dir = tmp_path / "feeds"
    write_feed_part(job, awkward_dir, data_dir, 0)
    query = job.start(str(data_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        initial_count = job.result().count()
        for part in range(1, NUM_PARTS):
            write_feed_part(job, awkward_dir, data_dir, part)
        # The first call may return based on a file listing started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_reference_sql("stream_latest_revisions", awkward_dir)
    assert 0 < initial_count < len(expected)
    assert_same_rows(job.result(), expected)


def test_upserts_and_deletes_survive_snapshots_and_replays(spark, tmp_path):
    schema, expected = "id int, value int", {}
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], "value > 0", snapshot_every=3
    )
    batches = [{1: 1, 2: 1, 3: 0}, {1: 2, 3: 1}, {2: 0}, {3: 0, 4: 1}, {2: 5, 1: 0}]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_local_table(spark, list(changes.items()), schema), batch_id
            )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert collect_tuples(table.read(before=3)) == [(1, 2), (3, 1)]


def test_incremental_batch_emits_only_changed_totals(tmp_path, outputs):
    history = [
        (10 + code, code, "Vila", 2021, PROGRAMME, TOTAL, 1.0) for code in range(500)
    ]
    late = [(*ids, "Vila", 2021, PROGRAMME, TOTAL, 4.0) for ids in ((1, 7), (999, 8))]
    spy_job = YearlyTrend(outputs)
    job = YearlyTrend(outputs)
    batches = []

    def record_and_save(batch_df, batch_id):
        batches.append(collect_tuples(batch_df))
        job.save(batch_df, batch_id)

    spy_job.save = record_and_save
    (feed_dir := tmp_path / "feeds/indicator_rows.parquet").mkdir(parents=True)
    for name, rows in (("history", history), ("late", late)):
        source_dir = write_tables(tmp_path / name, indicator_rows=rows)
        shutil.copy(
            f"{source_dir}/indicator_rows.parquet", feed_dir / f"{name}.parquet"
        )
        result = spy_job.catch_up(str(feed_dir.parent))
    assert batches[1:] == [[(7, "Vila", 2021, 1.0, -1), (7, "Vila", 2021, 4.0, 1)]]
    assert collect_tuples(result) == [(2021, 500, 503.0)]
    assert {path.name for path in tmp_path.glob("outputs/*/*")} == {
        "checkpoint",
        "totals",
    }


def test_multiple_territories_share_a_state_key(tmp_path, outputs):
    job = YearlyTrend(outputs)
    assert (
        count_state_updates(
            job,
            write_indicator_file(tmp_path, "all", make_territory_rows(3000, 1, 2.0)),
        )
        < 300
    )
    assert collect_tuples(job.result()) == [(2021, 3000, 6000.0)]


def test_shard_count_scales_with_feed_size(tmp_path, outputs, monkeypatch):
    data_dir = write_indicator_file(tmp_path, "all", make_territory_rows(9000, 1, 2.0))
    feed_bytes = (tmp_path / "all/indicator_rows.parquet").stat().st_size
    monkeypatch.setattr(totals, "_FEED_BYTES_PER_SHARD", feed_bytes / 399.5)
    assert count_state_updates(YearlyTrend(outputs), data_dir) == 400


@pytest.mark.parametrize("feed_bytes, each", [(0, 16), (2**50, 256)])
def test_shards_are_evenly_distributed_across_partitions(spark, feed_bytes, each):
    keys = [(key,) for key in totals.compute_shard_keys(spark, feed_bytes)]
    shards = create_local_table(spark, keys, "shard bigint").repartition(8, "shard")
    assert (
        collect_tuples(shards.groupBy(spark_partition_id()).count(), "count")
        == [(each,)] * 8
    )


def test_restarted_stream_reuses_checkpointed_shard_keys(
    tmp_path, outputs, monkeypatch
):
    YearlyTrend(outputs).catch_up(
        write_indicator_file(tmp_path, "history", make_territory_rows(200, 1000, 1.0))
    )
    monkeypatch.setattr(totals, "_FEED_BYTES_PER_SHARD", 7)
    data_dir = write_indicator_file(tmp_path, "late", make_territory_rows(200, 1, 3.0))
    assert collect_tuples(YearlyTrend(outputs).catch_up(data_dir)) == [
        (2021, 200, 600.0)
    ]

    (tmp_path / "outputs/yearly_trend/checkpoint/shards").unlink()
    with pytest.raises(RuntimeError, match="new folder"):
        YearlyTrend(outputs).catch_up(data_dir)


def test_edge_case_rows_do_not_affect_other_territories_in_shard(tmp_path, outputs):
    # Synthetic data. Each total is a power of two, so the sum identifies the included rows.
    large_int = 2**62
    first_batch = [
        (large_int + 1, large_int, "Vila", 2021, 1.0),
        (large_int + 1, large_int + 1, "Vila", 2021, 2.0),
        (10, -1, "a\0b", 2021, 4.0),
        (11, -1, "a\0c", 2021, 8.0),
        *[(12, -1, "", 2021, 16.0)] * 2,
        (None, 5, "Vila", 2021, 32.0),
        (13, None, "Vila", 2021, 64.0),
        (14, 6, None, 2021, 128.0),
        (15, 6, "Vila", None, 256.0),
        (16, 6, "Vila", 2021, None),
        (17, 7, "Vila", 2021, 1024.0),
    ]
    second_batch = [
        (large_int, large_int, "Vila", 2021, 2048.0),
        (large_int + 2, large_int + 1, "Vila", 2021, 4096.0),
        (12, -1, "", 2021, 16.0),
        (17, 7, "Vila", 2021, 512.0),
        (1, -1, "a\0b", 2021, float("nan")),
    ]
    (checkpoint := tmp_path / "outputs/yearly_trend/checkpoint").mkdir(parents=True)
    (checkpoint / "shards").write_text("[0]")
    results = []
    for name, rows in (("empty", []), ("first", first_batch), ("second", second_batch)):
        data_dir = write_indicator_file(
            tmp_path, name, [(*row[:4], PROGRAMME, TOTAL, row[4]) for row in rows]
        )
        results.append(collect_tuples(YearlyTrend(outputs).catch_up(data_dir)))
    unchanged = 2.0 + 4 + 8 + 16 + 32
    assert results == [
        [],
        [(2021, 7, unchanged + 1 + 1024)],
        [(2021, 7, unchanged + 2048 + 512)],
    ]


def test_monthly_estimates_are_summed_as_cents_in_one_shuffle(
    spark, outputs, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        SnapshotTable, "replace", lambda _, df, __: plans.append(get_physical_plan(df))
    )
    changelog = create_local_table(
        spark, [(7, "Vila", 2021, 1200.0, 1)], totals._CHANGELOG_SCHEMA
    )
    MonthlyRiskTotals(outputs).save(changelog, 0)
    partial_sums = plans[0].split("partial_sum(")[1:]
    assert (
        sum(bool(re.match(r"[^,]*rint[^,]* as bigint", expr)) for expr in partial_sums)
        == 3
    )
    assert plans[0].count("Exchange") == 1


def test_monthly_retractions_are_exact_to_the_cent_at_any_magnitude(tmp_path, outputs):
    # Synthetic totals with monthly amounts below, near and far above 100 million.
    amounts = [
        0.0,
        0.07,
        -0.84,
        32.1,
        1_199_999_999.88,
        1.2e9,
        -1.25e9,
        7_654_321_098_765.43,
        None,
    ]
    outliers = [9.87654321e15, 1.1e19, 2.0**80]
    valid = [
        (100 + i, i, "Vila", 2021, PROGRAMME, TOTAL, x) for i, x in enumerate(amounts)
    ]
    stale = [
        (200 + i, i, "Alto", 2021, PROGRAMME, TOTAL, x)
        for i, x in enumerate(amounts + outliers)
    ]
    no_total = [
        (300 + i, i, "Serra", 2021 + i, PROGRAMME, FAMILIES, 5.0) for i in range(3)
    ]
    null_key = [(400, None, "Vila", 2021, PROGRAMME, TOTAL, 9.0)]
    late = [(line_no - 200, *row, 1000.01) for line_no, *row, _ in stale]
    job = MonthlyRiskTotals(outputs)
    job.catch_up(
        write_indicator_file(tmp_path, "first", valid + stale + no_total + null_key)
    )
    result = job.catch_up(write_indicator_file(tmp_path, "late", late + valid))
    combined_dir = write_tables(
        tmp_path / "whole", indicator_rows=valid + stale + no_total + null_key + late
    )
    assert_same_rows(
        result, run_reference_sql("stream_monthly_risk_totals", combined_dir)
    )


def test_superseded_batch_directories_are_cleaned_up(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "whole"), "id bigint")
    upsert_table = UpsertTable(
        spark, str(tmp_path / "keyed"), "id bigint", ["id"], snapshot_every=2
    )
    for batch_id in range(10):
        snapshot_table.replace(spark.range(batch_id), batch_id)
        upsert_table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_tuples(upsert_table.read()) == collect_tuples(spark.range(10))
    assert (snapshot_table.read().count(), snapshot_table.read(before=9).count()) == (
        9,
        8,
    )
    subdirs = ("whole/snapshots", "keyed/snapshots", "keyed/changes")
    assert [len(list((tmp_path / subdir).iterdir())) for subdir in subdirs] == [3, 3, 4]


def test_partially_written_batch_is_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    (tmp_path / "rows/batch=1").mkdir()
    pq.write_table(spark.range(5).toArrow(), tmp_path / "rows/batch=1/part-0.parquet")
    assert collect_tuples(table.read()) == [(0,), (1,)]
