"""Streaming jobs: stream equals batch, restarts neither lose nor repeat output, replayed batches are idempotent."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from unittest.mock import MagicMock

from pyspark.sql import functions as F

from eventlens import tables
from eventlens.plans import actions, streams
from eventlens.sinks.versioned import read_batches
from eventlens.streaming.runner import drain
from tests.conftest import spark_rows


def _split(spark, base_dir, name, order_col, parts, folder):
    """Write table ``name`` as ``parts`` files in ``order_col`` order (file i holds the i-th range)."""
    df = tables.load(spark, base_dir, name).repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    df.write.parquet(folder)
    files = sorted(glob.glob(f"{folder}/part-*.parquet"))
    # The file stream reads files in modification-time order: make it the range order.
    base = os.path.getmtime(files[0]) - 1000
    for i, f in enumerate(files):
        os.utime(f, (base + i, base + i))
    return files


def _stream_of(spark, name, folder):
    return spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _undo_last_commit(checkpoint):
    """Pretend the job died after writing its last batch but before committing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_arrival_stamp_laws(spark, small_dir):
    from eventlens.plans import streams

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = streams.arrival_time_stamp(spark, small_dir)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = out.collect()
    assert len(rows) == tables.load(spark, small_dir, "user_actions").count()
    stamps = {r.proc_time for r in rows}
    assert len(stamps) == 1
    stamp = next(iter(stamps))
    assert started - dt.timedelta(seconds=1) <= stamp <= ended


def test_stateful_alerts_are_a_subset_of_the_batch_alerts(spark, odd_dir):
    from eventlens.plans import rides, udfs

    streamed = udfs.udf_stateful(spark, odd_dir)
    batch = rides.long_ride_alerts(spark, odd_dir)
    assert streamed.subtract(batch).count() == 0
    # Every ride whose deadline the watermark passed is reported.
    r = tables.load(spark, odd_dir, "ride_events")
    wm = r.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=60)
    due = batch.where(F.col("start_time") + F.expr("INTERVAL 2 HOURS") < F.lit(wm))
    assert due.subtract(streamed).count() == 0


def test_expiring_pairs_stream_equals_batch(spark, odd_dir):
    from eventlens.plans import rides
    from eventlens.streaming.state import expiring_pairs

    work = tempfile.mkdtemp(prefix="pairs-", dir="/tmp")
    stream = tables.load_stream(spark, odd_dir, "ride_events").select(
        "driver_id", "ride_id", "is_start", "event_time", "passenger_cnt"
    )
    writer = (
        expiring_pairs(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/ck")
    )
    drain(writer)
    got = spark.read.parquet(f"{work}/out")
    want = rides.expiring_count_window_average(spark, odd_dir)
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_time_bounded_stream_join_equals_batch_join(spark, odd_dir):
    from eventlens.operators.stream_joins import stream_equi_join

    items = tables.load(spark, odd_dir, "item_feed").where(F.col("item_type").isNotNull())
    even = items.where(F.col("item_id") % 2 == 0).select(
        F.col("item_id").alias("even_id"), "item_type", F.col("emit_ts").alias("left_ts")
    )
    odd = items.where(F.col("item_id") % 2 != 0).select(
        F.col("item_id").alias("odd_id"), "item_type", F.col("emit_ts").alias("right_ts")
    )
    want = stream_equi_join(even, odd, ["item_type"]).where(
        F.abs(F.unix_seconds("left_ts") - F.unix_seconds("right_ts")) <= 600
    )
    work = tempfile.mkdtemp(prefix="sjoin-", dir="/tmp")
    src = tables.load_stream(spark, odd_dir, "item_feed").where(F.col("item_type").isNotNull())
    s_even = src.where(F.col("item_id") % 2 == 0).select(
        F.col("item_id").alias("even_id"), "item_type", F.col("emit_ts").alias("left_ts")
    )
    s_odd = src.where(F.col("item_id") % 2 != 0).select(
        F.col("item_id").alias("odd_id"), "item_type", F.col("emit_ts").alias("right_ts")
    )
    joined = stream_equi_join(s_even, s_odd, ["item_type"], within="10 minutes")
    drain(joined.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck"))
    got = spark.read.parquet(f"{work}/out")
    cols = ["item_type", "even_id", "odd_id", "left_ts", "right_ts"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_top3_stream_job_ranks_only_closed_windows(spark, mid_dir):
    from eventlens.plans import actions as act
    from eventlens.plans import streams

    got = streams.category_revenue_top3_stream(spark, mid_dir)
    want = act.category_revenue_top3(spark, mid_dir)
    assert got.count() > 0
    assert got.subtract(want).count() == 0


def test_stateful_alerts_do_not_depend_on_the_session_zone(spark, odd_dir):
    from eventlens.plans import rides, udfs

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        streamed = udfs.udf_stateful(spark, odd_dir)
        batch = rides.long_ride_alerts(spark, odd_dir)
        got = streamed.select("ride_id", F.unix_millis("start_time").alias("ms"), "reason")
        want = batch.select("ride_id", F.unix_millis("start_time").alias("ms"), "reason")
        assert got.count() > 0
        assert got.subtract(want).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_compacted_pv_uv_reads_equal_full_reads(spark, odd_dir):
    from eventlens.streaming import traffic as ts

    work = tempfile.mkdtemp(prefix="compact-", dir="/tmp")
    files = _split(spark, odd_dir, "user_actions", "arrival_ms", 4, f"{work}/all")
    os.makedirs(f"{work}/src")

    def arrive(batch):
        for f in batch:
            os.link(f, f"{work}/src/{os.path.basename(f)}")

    def run():
        stream = _stream_of(spark, "user_actions", f"{work}/src")
        drain(ts.start_daily_pv_uv(stream, f"{work}/updates", f"{work}/ck"))

    # Stream the first half, compact, then the rest: the compacted read must equal a full read.
    arrive(files[:2])
    run()
    assert ts.compact_daily_pv_uv(spark, f"{work}/updates", f"{work}/compacted") is not None
    arrive(files[2:])
    run()
    full = ts.read_daily_pv_uv(spark, f"{work}/updates")
    compacted = ts.read_daily_pv_uv(spark, f"{work}/updates", f"{work}/compacted")
    assert spark_rows(compacted) == spark_rows(full)
    from eventlens.plans import actions

    assert spark_rows(full) == spark_rows(actions.daily_pv_uv_batch(spark, odd_dir))


def test_pv_uv_running_totals_on_a_processing_time_trigger(spark, odd_dir):
    import time

    from eventlens.plans import actions
    from eventlens.streaming import traffic as ts

    work = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    files = _split(spark, odd_dir, "user_actions", "arrival_ms", 2, f"{work}/all")
    os.makedirs(f"{work}/src")
    os.link(files[0], f"{work}/src/{os.path.basename(files[0])}")
    stream = _stream_of(spark, "user_actions", f"{work}/src")
    query = ts.start_daily_pv_uv(stream, f"{work}/updates", f"{work}/ck", trigger="1 second").start()
    try:
        query.processAllAvailable()
        first = ts.read_daily_pv_uv(spark, f"{work}/updates")
        part = sum(r.pv for r in first.collect())
        os.link(files[1], f"{work}/src/{os.path.basename(files[1])}")
        deadline = time.time() + 120
        while time.time() < deadline and sum(r.pv for r in ts.read_daily_pv_uv(spark, f"{work}/updates").collect()) == part:
            time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    total = ts.read_daily_pv_uv(spark, f"{work}/updates")
    assert 0 < part < sum(r.pv for r in total.collect())
    assert spark_rows(total) == spark_rows(actions.daily_pv_uv_batch(spark, odd_dir))


def test_pv_uv_totals_do_not_depend_on_file_order(spark, mid_dir):
    from eventlens.plans import actions
    from eventlens.sinks.versioned import committed_batches, read_batches
    from eventlens.streaming import traffic as ts

    work = tempfile.mkdtemp(prefix="shuffled-", dir="/tmp")
    files = _split(spark, mid_dir, "user_actions", "arrival_ms", 4, f"{work}/all")
    os.makedirs(f"{work}/src")
    for k in (3, 0, 2, 1):  # the newest rows arrive first, one file in each micro-batch
        os.link(files[k], f"{work}/src/{os.path.basename(files[k])}")
        stream = _stream_of(spark, "user_actions", f"{work}/src")
        drain(ts.start_daily_pv_uv(stream, f"{work}/counts", f"{work}/ck", totals_dir=f"{work}/totals"))
    want = spark_rows(actions.daily_pv_uv_batch(spark, mid_dir))
    assert spark_rows(ts.read_daily_pv_uv(spark, f"{work}/counts")) == want
    # Totals come after every batch, and the latest of each day are those of the whole table.
    assert len(committed_batches(spark, f"{work}/totals")) == 4
    latest = {r.day: tuple(r)[:4] for r in read_batches(spark, f"{work}/totals").orderBy("batch_id").collect()}
    assert sorted(latest.values()) == sorted(tuple(r) for r in actions.daily_pv_uv_batch(spark, mid_dir).collect())


def test_pv_uv_totals_read_only_the_days_they_touch(spark, mid_dir):
    from eventlens.sinks.versioned import committed_batches
    from eventlens.streaming import traffic as ts

    work = tempfile.mkdtemp(prefix="touched-", dir="/tmp")
    files = _split(spark, mid_dir, "user_actions", "arrival_ms", 3, f"{work}/all")
    os.makedirs(f"{work}/src")
    for f in files:
        os.link(f, f"{work}/src/{os.path.basename(f)}")
        drain(ts.start_daily_pv_uv(_stream_of(spark, "user_actions", f"{work}/src"), f"{work}/counts", f"{work}/ck", totals_dir=f"{work}/totals"))
    last = max(committed_batches(spark, f"{work}/counts"))
    touched = {r.day for r in read_batches(spark, f"{work}/counts").where(F.col("batch_id") == last).select("day").distinct().collect()}
    totals = read_batches(spark, f"{work}/totals")
    assert {r.day for r in totals.where(F.col("batch_id") == last).collect()} == touched
    assert len(touched) < totals.select("day").distinct().count()
    scan = ts._counts(spark, f"{work}/counts", None).where(F.col("day").isin(list(touched)))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan or "PartitionFilters: [isnotnull(day" in plan
    assert spark_rows(ts.read_latest_totals(spark, f"{work}/totals")) == spark_rows(ts.read_daily_pv_uv(spark, f"{work}/counts"))


def test_alert_lines_reach_the_worker_output(tmp_path):
    import subprocess
    import sys

    script = (
        "from eventlens.session import local_session\n"
        "from eventlens.sinks.alerts import log_rows\n"
        "log_rows(local_session(cores='1').range(3).toDF('n'), 'over limit')\n"
    )
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120, check=True)
    assert [line.split("over limit: ")[1] for line in done.stderr.splitlines() if "over limit: " in line] == [
        '{"n":0}', '{"n":1}', '{"n":2}'
    ]


def test_tick_lines_are_taken_or_rejected_once_for_any_cut(spark, mid_dir):
    from eventlens.operators.ticks import judged_ticks, tick_windows
    from eventlens.streaming import ticks

    lines = tables.load(spark, mid_dir, "tick_lines")
    want = spark_rows(tick_windows(lines))
    rejected = spark_rows(judged_ticks(lines, 3000, 5000).where("reason is not null").select("arrival_seq", "line", "reason"))
    for parts in (1, 5):
        work = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
        _split(spark, mid_dir, "tick_lines", "arrival_seq", parts, f"{work}/src")
        drain(ticks.tick_writer(_stream_of(spark, "tick_lines", f"{work}/src"), f"{work}/out", f"{work}/ck"))
        _undo_last_commit(f"{work}/ck")
        drain(ticks.tick_writer(_stream_of(spark, "tick_lines", f"{work}/src"), f"{work}/out", f"{work}/ck"))
        windows = ticks.read_windows(spark, f"{work}/out")
        assert spark_rows(windows) == want
        assert spark_rows(ticks.read_rejected(spark, f"{work}/out")) == rejected
        taken = windows.select(F.sum(F.size(F.filter(F.split("vals", r"(?<=\d)-"), lambda v: v != "")))).first()[0]
        assert taken + len(rejected) == lines.count()


def test_tick_lines_at_the_ends_of_their_range(spark):
    """Made-up lines: the largest and smallest times, one that is too large, and lines without fields."""
    from eventlens.operators.ticks import judged_ticks

    lines = ["a,-9223372036854775808", "a,9223372036854775807", "a,9223372036854775808", "", "a", " ,5", "a, 7 ,x", "a,1.5"]
    got = judged_ticks(spark.createDataFrame(list(enumerate(lines)), "arrival_seq long, line string"), 3000, 5000).collect()
    assert [r.reason for r in sorted(got, key=lambda r: r.arrival_seq)] == [None, None, "time", "fields", "fields", "key", "late", "time"]


def test_streamed_sessions_equal_the_batch_for_files_in_time_order(spark, mid_dir):
    """Files in time order, with a row of its own that moves the watermark past everything at the end."""
    work = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    rows = spark.read.parquet(f"{mid_dir}/user_actions.parquet").where("ts_ms is not null")
    low, high = rows.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    third = (high - low) // 3 + 1
    last = rows.limit(1).withColumn("ts_ms", F.lit(high + 86_400_000)).withColumn("user_id", F.lit("the last one"))
    cuts = [rows.where(F.floor((F.col("ts_ms") - low) / third) == n) for n in range(3)] + [last]
    want = actions.user_session_windows(spark, mid_dir)
    for n, part in enumerate(cuts):
        part.coalesce(1).write.mode("append").parquet(f"{work}/user_actions.parquet")
        got = streams.user_session_stream(spark, work, folder=f"{work}/run")
        if n == 1:
            assert 0 < got.count() < want.count()
    assert spark_rows(got.select(want.columns)) == spark_rows(want)


def test_sessions_a_gap_apart_join_and_late_rows_bridge_open_ones(spark):
    work = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    minute = 60_000
    schema = tables.SCHEMAS["user_actions"]
    batches = [[("a", 0), ("a", 30), ("b", 0), ("b", 31), ("c", 0), ("c", 50)], [("c", 25), (None, 3)], [("z", 10_000)]]
    for batch in batches:
        rows = [{"action_id": 1, "user_id": u, "ts_ms": t * minute, "action": " Purchase"} for u, t in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/user_actions.parquet")
        got = streams.user_session_stream(spark, work, folder=f"{work}/run")
    found = sorted((r.user_id, r.session_end.timestamp() - r.session_start.timestamp(), r.events, r.purchases) for r in got.collect())
    assert found == [("a", 3600, 2, 2), ("b", 1800, 1, 1), ("b", 1800, 1, 1), ("c", 4800, 3, 3)]


def test_ride_state_is_read_and_written_once_for_all_rides_of_a_group():
    from pyspark.sql import Row

    from eventlens.streaming.state import RideAlertProcessor

    handle = MagicMock()
    state = handle.getMapState.return_value
    state.iterator.return_value = iter([])
    handle.getValueState.return_value.get.return_value = None
    processor = RideAlertProcessor()
    processor.init(handle)
    handle.reset_mock()
    # Made-up rides of one minute, but for ride 7, which takes three hours.
    rows = [Row(ride_id=i, driver_id=1, is_start=start, event_ms=0 if start else 10_800_000 if i == 7 else 60_000) for start in (True, False) for i in range(500)]
    assert [(r.ride_id, r.reason) for r in processor.handleInputRows((0,), iter(rows), None)] == [(7, "long")]
    assert len(handle.mock_calls) < 10
