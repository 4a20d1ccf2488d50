"""Streaming jobs on small made-up feeds: watermarks, restarts, upserts."""

import datetime as dt
import os
import shutil
import time
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.__main__ import main
from pluvio.session import new_work_dir
from pluvio.streaming import jobs
from tests.fixtures import READING_SCHEMA, frame, reading


def _feed_rows(spec):
    return [reading(i, m, f"2024-01-29 {hm}:00", gauge=g) for i, hm, m, g in spec]


FILES = [
    [(1, "10:01", 1, "a"), (2, "10:06", 2, "b")],
    [(3, "10:03", 4, "a"), (4, "10:30", 8, None)],
    [(5, "10:02", 16, "a"), (6, "11:00", 32, "b")],  # row 5 is behind the watermark
]


def _run_files(spark, start, files=FILES):
    """Write one file per run and resume the same query each time; returns the work folder."""
    work = new_work_dir(spark, "test-stream")
    feed = os.path.join(work, "feed")
    for n, rows in enumerate(files):
        frame(spark, _feed_rows(rows)).coalesce(1).write.parquet(os.path.join(feed, f"f{n}"))
        stream = jobs.parquet_stream(spark, feed, READING_SCHEMA, max_files_per_trigger=1)
        queries = start(stream, work)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return work


def _t(hm):
    return dt.datetime.fromisoformat(f"2024-01-29 {hm}:00")


def test_tumbling_windows_append_each_closed_window_once(spark):
    work = _run_files(
        spark, lambda s, w: jobs.start_append(jobs.windowed_totals(s, "5 minutes"), os.path.join(w, "out"), os.path.join(w, "ck"))
    )
    out = {r.window_start: r.suma for r in spark.read.parquet(os.path.join(work, "out")).collect()}
    assert out == {_t("10:00"): 5, _t("10:05"): 2, _t("10:30"): 8}


def test_tumbling_windows_update_mode_keeps_latest(spark):
    work = _run_files(
        spark, lambda s, w: jobs.start_update_log(jobs.windowed_totals(s, "5 minutes"), os.path.join(w, "out"), os.path.join(w, "ck"))
    )
    latest = {r.window_start: r.suma for r in jobs.latest_values(spark, os.path.join(work, "out"), ["window_start", "window_end"]).collect()}
    assert latest == {_t("10:00"): 5, _t("10:05"): 2, _t("10:30"): 8, _t("11:00"): 32}


def test_sliding_windows_labelled_by_end(spark):
    work = _run_files(
        spark,
        lambda s, w: jobs.start_append(jobs.windowed_totals(s, "10 minutes", "5 minutes"), os.path.join(w, "out"), os.path.join(w, "ck")),
    )
    out = {r.window_end: r.suma for r in spark.read.parquet(os.path.join(work, "out")).collect()}
    assert out == {_t("10:05"): 5, _t("10:10"): 7, _t("10:15"): 2, _t("10:35"): 8, _t("10:40"): 8}


def test_keyed_hourly_windows(spark):
    work = _run_files(
        spark,
        lambda s, w: jobs.start_append(jobs.windowed_totals(s, "1 hour", keys=("gauge_id",)), os.path.join(w, "out"), os.path.join(w, "ck")),
        files=FILES + [[(7, "12:30", 64, "a")]],
    )
    out = {(r.gauge_id, r.window_start): r.suma for r in spark.read.parquet(os.path.join(work, "out")).collect()}
    # Row 5 (10:02) is behind the 10:20 watermark, but its hourly window ends at 11:00, so it counts.
    assert out == {("a", _t("10:00")): 21, ("b", _t("10:00")): 2, (None, _t("10:00")): 8, ("b", _t("11:00")): 32}


def test_minute_upsert_equals_one_batch_grouping(spark):
    files = FILES + [[(7, "10:01", 100, "a"), (8, "10:01", Decimal("0.5"), None), (9, "09:00", 3, "b")]]
    work = _run_files(spark, lambda s, w: jobs.start_minute_upsert(s, os.path.join(w, "minutes"), os.path.join(w, "ck")), files)
    table = jobs.read_minute_table(spark, os.path.join(work, "minutes"))
    got = sorted(map(tuple, table.collect()), key=repr)
    everything = frame(spark, [r for f in files for r in _feed_rows(f)])
    want = everything.groupBy("gauge_id", F.col("date_time").alias("minute")).agg(F.sum("measurement").cast("decimal(28,6)").alias("suma"))
    assert got == sorted(map(tuple, want.collect()), key=repr)
    assert table.groupBy("gauge_id", "minute").count().where("count > 1").count() == 0


def test_a_repeated_batch_restores_the_day_it_was_replacing(spark):
    work = new_work_dir(spark, "test-upsert").removeprefix("file:")
    table, merged = f"{work}/minutes", f"{work}/merged"

    def minutes(*rows):
        return spark.createDataFrame([(g, _t(hm), Decimal(v)) for g, hm, v in rows], "gauge_id string, minute timestamp_ntz, suma decimal(28,6)")

    jobs.upsert_minutes(minutes(("a", "10:01", 1), ("b", "10:02", 2)), 0, table, merged)
    late = minutes(("a", "10:01", 5), (None, "10:03", 7))
    jobs.upsert_minutes(late, 1, table, merged)
    # As if the batch had been stopped after the old day was removed.
    shutil.rmtree(f"{table}/day=2024-01-29")
    jobs.upsert_minutes(late, 1, table, merged)
    got = {(r.gauge_id, r.minute): r.suma for r in jobs.read_minute_table(spark, table).collect()}
    assert got == {("a", _t("10:01")): 5, ("b", _t("10:02")): 2, (None, _t("10:03")): 7}


def test_files_dated_long_before_the_newest_are_read(spark):
    work = new_work_dir(spark, "test-old-files").removeprefix("file:")
    schema = "seq long, received_at timestamp, value string"
    for seq, age_days in ((1, 0), (2, 30)):
        folder = f"{work}/posts/{seq}"
        spark.createDataFrame([(seq, None, f'{{"id":{seq}}}')], schema).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            then = time.time() - age_days * 86400
            os.utime(f"{folder}/{name}", (then, then))
        for query in jobs.stream_ingest(jobs.parquet_stream(spark, f"{work}/posts", schema), f"{work}/readings", f"{work}/bad", f"{work}/ck"):
            query.awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{work}/readings").collect()) == [1, 2]


def test_stream_ingest_from_the_command_line(spark):
    work = new_work_dir(spark, "test-command-line")
    for seq in (1, 2):
        posts = spark.createDataFrame([(seq, None, f'{{"id":{seq}}}')], "seq long, received_at timestamp, value string")
        posts.write.parquet(os.path.join(work, "posts", str(seq)))
        assert main(["stream_ingest", "--tables", os.path.join(work, "posts"), "--out", os.path.join(work, "rain")], spark) == 0
    stored = jobs.read_stream_store(spark, os.path.join(work, "rain", "readings"))
    assert sorted(r.id for r in stored.collect()) == [1, 2]


def test_minute_upsert_keeps_its_sums_in_the_table_only(spark):
    seen = []

    def start(stream, work):
        seen.append(jobs.start_minute_upsert(stream, os.path.join(work, "minutes"), os.path.join(work, "ck")))
        return seen[-1]

    work = _run_files(spark, start)
    assert all(not q.lastProgress["stateOperators"] for q in seen)
    table, merged = os.path.join(work, "minutes"), os.path.join(work, "ck", "merged")
    before = sorted(map(tuple, jobs.read_minute_table(spark, table).collect()), key=repr)
    jobs.add_minutes_of(frame(spark, _feed_rows(FILES[-1])), len(FILES) - 1, table, merged)
    assert sorted(map(tuple, jobs.read_minute_table(spark, table).collect()), key=repr) == before


def test_added_minutes_are_merged_in_one_read_of_their_days(spark, monkeypatch):
    work = new_work_dir(spark, "test-add").removeprefix("file:")
    table, merged = f"{work}/minutes", f"{work}/merged"
    jobs.add_minutes_of(frame(spark, _feed_rows([(1, "10:01", 1, "a"), (2, "10:02", 2, None)]) + [reading(3, 4, "2024-01-28 10:01:00", gauge="a")]), 0, table, merged)
    read, stored = [], jobs._stored
    monkeypatch.setattr(jobs, "_stored", lambda spark, path, schema: read.append(path) or stored(spark, path, schema))
    late = _feed_rows([(4, "10:02", 8, None), (4, "10:02", 8, None), (5, "10:03", None, "a")]) + [reading(6, 1, None)]
    jobs.add_minutes_of(frame(spark, late), 1, table, merged)
    assert read.count(table) == 1
    got = jobs.read_minute_table(spark, table).collect()
    assert len(got) == 4 and {(r.gauge_id, r.minute): r.suma for r in got} == {
        ("a", _t("10:01")): 1, (None, _t("10:02")): 18, ("a", _t("10:03")): 0, ("a", dt.datetime(2024, 1, 28, 10, 1)): 4}
