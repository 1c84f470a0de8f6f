"""Arriving readings: batch merges, the streaming ingest, live settlement and the feature refresh."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from wattcast.plans.feature_jobs import build_feature_table
from wattcast.sources import forecasts, readings
from wattcast.sources.tables import Tables
from wattcast.streaming import feature_refresh, load_watch, readings_merge, revisions, settlement, upsert


def _same_rows(a, b):
    cols = list(a.columns)
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def _land(src: str, folder: str, n_files: int) -> list[str]:
    """Write the raw readings as `n_files` arrival files, oldest first by modification time."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("reading_id", "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"arrival-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(path)
    return paths


def test_merge_in_any_order_with_replays_equals_ingest(spark, odd, tmp_path):
    raw = Tables(spark, odd).load_readings
    batches = readings_merge.arrival_batches(raw, 4)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for batch in list(reversed(batches)) + [batches[1], batches[3]]:
        readings_merge.merge_raw_batch(spark, batch, clean, quarantine)
    _same_rows(readings_merge.stored_clean(spark, clean), readings.clean_readings(raw))
    stored_rejects = spark.read.parquet(quarantine)
    assert stored_rejects.count() == stored_rejects.select("reading_id").distinct().count()
    assert stored_rejects.count() == readings.rejected_readings(raw).count()


def test_merge_resumes_after_a_stop_between_removing_and_replacing_a_partition(spark, odd, tmp_path, monkeypatch):
    raw = Tables(spark, odd).load_readings
    first, second = readings_merge.arrival_batches(raw, 2)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    os.makedirs(clean)  # all that a stop during the very first write leaves
    readings_merge.merge_raw_batch(spark, first, clean, quarantine)
    write = upsert.write_partitioned

    def stop(df, path, partition, dynamic=False):
        if dynamic:
            for row in df.select(partition).distinct().collect():
                shutil.rmtree(os.path.join(path, f"{partition}={row[0]}"), ignore_errors=True)
            raise InterruptedError
        write(df, path, partition, dynamic)

    monkeypatch.setattr(upsert, "write_partitioned", stop)
    with pytest.raises(InterruptedError):
        readings_merge.merge_raw_batch(spark, second, clean, quarantine)
    monkeypatch.undo()
    readings_merge.merge_raw_batch(spark, second, clean, quarantine)
    _same_rows(readings_merge.stored_clean(spark, clean), readings.clean_readings(raw))


def test_batch_merge_job_matches_ingest(spark, odd):
    _same_rows(readings_merge.clean_readings_merge(spark, odd), readings.clean_readings(Tables(spark, odd).load_readings))


def test_stream_restarts_and_replays_without_changing_the_result(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    files = _land(os.path.join(odd, "load_readings.parquet"), str(tmp_path / "all"), 3)
    os.makedirs(landing)
    for path in files[:2]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    clean, quarantine, checkpoint = (str(tmp_path / n) for n in ("clean", "quarantine", "checkpoint"))
    readings_merge.run_clean_stream(spark, landing, clean, quarantine, checkpoint, max_files_per_trigger=1)
    os.link(files[2], os.path.join(landing, os.path.basename(files[2])))
    readings_merge.run_clean_stream(spark, landing, clean, quarantine, checkpoint, max_files_per_trigger=1)
    # Simulate a stop after the last micro-batch was applied but before it was committed.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    readings_merge.run_clean_stream(spark, landing, clean, quarantine, checkpoint, max_files_per_trigger=1)
    raw = Tables(spark, odd).load_readings
    _same_rows(readings_merge.stored_clean(spark, clean), readings.clean_readings(raw))
    assert spark.read.parquet(quarantine).count() == readings.rejected_readings(raw).count()


def test_a_backlog_of_small_files_is_merged_at_once(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(os.path.join(odd, "load_readings.parquet"), landing, 6)
    _same_rows(readings_merge.streaming_clean_ingest(spark, odd, out_dir=out, source=landing), readings.clean_readings(Tables(spark, odd).load_readings))
    assert [name for name in os.listdir(os.path.join(out, "checkpoint", "commits")) if name.isdigit()] == ["0"]


def test_settlement_stream_matches_sql_after_all_arrivals(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    _land(os.path.join(odd, "load_readings.parquet"), landing, 3)
    got = settlement.streaming_settlement(spark, odd, out_dir=str(tmp_path / "out"), source=landing, max_files_per_trigger=1)
    assert_matches(got, odd, settlement.STREAMING_SETTLEMENT_SQL, rtol=1e-9, atol=1e-6)


def test_load_watch_matches_sql_after_stops_and_replays(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = _land(os.path.join(odd, "load_readings.parquet"), str(tmp_path / "all"), 3)
    os.makedirs(landing)
    for batch in (files[2:], files[:2]):  # the oldest readings arrive last
        for path in batch:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        got = load_watch.extreme_load_watch(spark, odd, out_dir=out, source=landing, max_files_per_trigger=1)
    assert got.count() > 0
    assert_matches(got, odd, load_watch.EXTREME_LOAD_WATCH_SQL, rtol=1e-9, atol=1e-6)


def test_revisions_match_sql_and_later_readings_leave_earlier_ones(spark, odd, tmp_path):
    raw, table = Tables(spark, odd).load_readings, str(tmp_path / "revisions")
    latest = forecasts.latest_forecasts(Tables(spark, odd).issued_forecasts)
    whole = revisions.settlement_revisions(spark, odd)
    assert_matches(whole, odd, revisions.SETTLEMENT_REVISIONS_SQL, rtol=1e-9, atol=1e-6)
    days = sorted(r[0] for r in whole.select("received_on").distinct().collect())
    cut = days[len(days) // 2]
    noon = F.lit(f"{cut} 12:00:00").cast("timestamp_ntz")
    revisions.update_revisions(spark, raw.where(F.col("received_at") < noon), latest, table)
    earlier = revisions.stored_revisions(spark, table).where(F.col("received_on") < F.lit(cut))
    before = sorted(earlier.collect())
    revisions.update_revisions(spark, raw, latest, table)
    assert before and sorted(revisions.stored_revisions(spark, table).where(F.col("received_on") < F.lit(cut)).collect()) == before
    assert_matches(revisions.stored_revisions(spark, table), odd, revisions.SETTLEMENT_REVISIONS_SQL, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("share", [0.1, 0.5])
def test_incremental_refresh_equals_full_rebuild(spark, odd, tmp_path, share):
    got = feature_refresh.incremental_feature_refresh(spark, odd, out_dir=str(tmp_path / "out"), late_share=share)
    _same_rows(got, build_feature_table(spark, odd))
