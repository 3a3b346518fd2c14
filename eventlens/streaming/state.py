"""Keyed stateful processors for streams.

``RideAlertProcessor`` keeps the rides of a group, by what is known of them (map state), and
the group's next deadline (value state) with an event-time timer:

- START and END both seen: report the ride if it lasted more than the limit;
- START seen, no END when the watermark passes START + limit: report ``no_end``;
- END seen first: wait for the START; if none comes within the limit, forget the ride.

A decided ride is remembered until its limit has passed, so that a repeated START or END
does not open it again; later repeats are behind the watermark. Then it is forgotten.

Every call of the state is a message to the JVM and costs more than a ride's own work. Rides are
therefore dealt to groups by a hash of their id, and a group reads and writes its state once a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keyed state processors need the RocksDB state store; select it for this session's new queries."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


# Times cross into Python as epoch milliseconds, so results do not depend on the session time zone.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


RIDE_GROUPS = 2048
_LONGS = T.ArrayType(T.LongType())


class RideAlertProcessor(StatefulProcessor):
    """State machine for long or unfinished rides, for a group of rides (event-time timers)."""

    def __init__(self, limit_ms: int = 2 * 3_600_000):
        self.limit_ms = limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", T.StructType([T.StructField("ms", T.LongType())]))
        # By kind (started, ended, decided): ids, the times from which the limit counts, and drivers of the rides.
        self.rides = handle.getMapState(
            "rides",
            T.StructType([T.StructField("kind", T.StringType())]),
            T.StructType([T.StructField(c, _LONGS) for c in ("ride_ids", "since_ms", "driver_ids")]),
        )

    def _read(self) -> dict[str, dict[int, tuple[int, int]]]:
        kinds = {"started": {}, "ended": {}, "decided": {}}
        for (kind,), (ride_ids, since_ms, driver_ids) in self.rides.iterator():
            kinds[kind] = dict(zip(ride_ids, zip(since_ms, driver_ids)))
        return kinds

    def _write(self, kinds: dict[str, dict[int, tuple[int, int]]]) -> None:
        """Keep the rides, with one timer at the first time when one of them is due."""
        for kind, rides in kinds.items():
            since = list(rides.values())
            self.rides.updateValue((kind,), (list(rides), [ms for ms, _ in since], [driver for _, driver in since]))
        due = min((ms for rides in kinds.values() for ms, _ in rides.values()), default=None)
        before = self.deadline.get()
        if due is None:
            self.rides.clear()
            self.deadline.clear()
        elif before is None or before[0] != due + self.limit_ms:
            self.deadline.update((due + self.limit_ms,))
            self.handle.registerTimer(due + self.limit_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        kinds = self._read()
        started, ended, decided = kinds["started"], kinds["ended"], kinds["decided"]
        for row in rows:
            ride_id = row.ride_id
            if ride_id in decided:
                continue
            (started if row.is_start else ended).setdefault(ride_id, (row.event_ms, row.driver_id))
            if ride_id in started and ride_id in ended:
                start_ms, driver_id = decided[ride_id] = started.pop(ride_id)
                if ended.pop(ride_id)[0] - start_ms > self.limit_ms:
                    yield Row(ride_id=ride_id, driver_id=driver_id, start_ms=start_ms, reason="long")
        self._write(kinds)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        kinds = self._read()
        passed = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()) - self.limit_ms
        for ride_id, (start_ms, driver_id) in kinds["started"].items():
            if start_ms <= passed:
                yield Row(ride_id=ride_id, driver_id=driver_id, start_ms=start_ms, reason="no_end")
        self._write({kind: {i: v for i, v in rides.items() if v[0] > passed} for kind, rides in kinds.items()})

    def close(self) -> None:
        pass


def ride_alerts(rides: DataFrame, delay: str = "60 seconds", limit_ms: int = 2 * 3_600_000) -> DataFrame:
    """Streaming ride alerts with a watermark ``delay`` behind the highest event time seen.

    Output: ``ride_id``, ``driver_id``, ``start_time``, ``reason``.
    """
    use_rocksdb_state(rides.sparkSession)
    alerts = (
        rides.withWatermark("event_time", delay)
        .withColumn("event_ms", F.unix_millis("event_time"))
        .withColumn("ride_group", F.pmod(F.xxhash64("ride_id"), F.lit(RIDE_GROUPS)))
        .groupBy("ride_group")
        .transformWithState(
            statefulProcessor=RideAlertProcessor(limit_ms),
            outputStructType=ALERT_SCHEMA,
            outputMode="Append",
            timeMode="EventTime",
        )
    )
    return alerts.select("ride_id", "driver_id", F.timestamp_millis("start_ms").alias("start_time"), "reason")


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.LongType()),
        T.StructField("pair_no", T.LongType()),
        T.StructField("first_ride_id", T.LongType()),
        T.StructField("mean_passengers", T.LongType()),
    ]
)


class ExpiringPairProcessor(StatefulProcessor):
    """Count-of-two means per driver whose pending first event expires ``ttl_ms`` after it was written.

    State: the pending event (value state) and the number of pairs emitted so far.
    An event-time timer at ``pending + ttl`` deletes the pending event, so expired
    state is never read again; a new event also ignores a pending event that is
    already ``ttl`` old. Rows of one driver within a micro-batch are processed in
    (event time, START first, ride id) order.
    """

    def __init__(self, ttl_ms: int = 10_000):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState(
            "pending",
            T.StructType(
                [T.StructField("ms", T.LongType()), T.StructField("ride_id", T.LongType()), T.StructField("n", T.LongType())]
            ),
        )
        self.count = handle.getValueState("pairs", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        driver_id = key[0]
        batch = pd.concat(list(rows), ignore_index=True)
        batch["_ms"] = batch["event_ms"].astype("int64")
        batch["_end_first"] = ~batch["is_start"].astype(bool)
        batch = batch.sort_values(["_ms", "_end_first", "ride_id"], kind="mergesort")
        pairs = self.count.get()[0] if self.count.exists() else 0
        pending = self.pending.get() if self.pending.exists() else None
        out = []
        for ms, ride_id, n in zip(batch["_ms"], batch["ride_id"], batch["passenger_cnt"]):
            if pending is not None and ms - pending[0] < self.ttl_ms:
                pairs += 1
                out.append((driver_id, pairs, pending[1], (int(pending[2]) + int(n)) // 2))
                pending = None
            else:
                pending = (int(ms), int(ride_id), int(n))
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        if pending is None:
            self.pending.clear()
        else:
            self.pending.update(pending)
            self.handle.registerTimer(pending[0] + self.ttl_ms)
        self.count.update((pairs,))
        if out:
            yield pd.DataFrame.from_records(out, columns=PAIR_SCHEMA.fieldNames())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.pending.clear()
        yield from ()

    def close(self) -> None:
        pass


def expiring_pairs(rides: DataFrame, delay: str = "10 seconds", ttl_ms: int = 10_000) -> DataFrame:
    """Streaming count-of-two means per driver with an expiring pending event."""
    use_rocksdb_state(rides.sparkSession)
    return (
        rides.withWatermark("event_time", delay)
        .withColumn("event_ms", F.unix_millis("event_time"))
        .groupBy("driver_id")
        .transformWithStateInPandas(
            statefulProcessor=ExpiringPairProcessor(ttl_ms),
            outputStructType=PAIR_SCHEMA,
            outputMode="Append",
            timeMode="EventTime",
        )
    )


BOARD_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("driver_id", "events", "finished_rides", "open_rides", "last_ms")]
)


class DriverBoardProcessor(StatefulProcessor):
    """Per driver: events so far, finished and open rides, and the latest event time.

    The map state has what is known of each ride: its START (1), its END (2) or both (3). It never
    expires, so an END counts however late it comes, and a repeated event changes no ride.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        totals = T.StructType([T.StructField(c, T.LongType()) for c in ("events", "finished", "open", "last_ms")])
        self.totals = handle.getValueState("totals", totals)
        seen = T.StructType([T.StructField("seen", T.IntegerType())])
        self.rides = handle.getMapState("rides", T.StructType([T.StructField("ride_id", T.LongType())]), seen)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events, finished, open_, last_ms = self.totals.get() if self.totals.exists() else (0, 0, 0, None)
        for pdf in rows:
            events += len(pdf)
            newest = int(pdf["event_ms"].max())
            last_ms = newest if last_ms is None else max(last_ms, newest)
            kinds = pdf["is_start"].map({True: 1, False: 2}).groupby(pdf["ride_id"]).agg(lambda k: sum(set(k)))
            for ride_id, seen in kinds.items():
                ride = (int(ride_id),)
                before = self.rides.getValue(ride)[0] if self.rides.containsKey(ride) else 0
                now = before | int(seen)
                if now != before:
                    self.rides.updateValue(ride, (now,))
                    finished += now == 3
                    open_ += (now == 1) - (before == 1)
        self.totals.update((events, finished, open_, last_ms))
        yield pd.DataFrame([(key[0], events, finished, open_, last_ms)], columns=BOARD_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def driver_board(rides: DataFrame) -> DataFrame:
    """The updated board row of every driver that a micro-batch has events of."""
    use_rocksdb_state(rides.sparkSession)
    board = (
        rides.select("driver_id", "ride_id", "is_start", F.unix_millis("event_time").alias("event_ms"))
        .groupBy("driver_id")
        .transformWithStateInPandas(
            statefulProcessor=DriverBoardProcessor(), outputStructType=BOARD_SCHEMA, outputMode="Update", timeMode="None"
        )
    )
    return board.select("driver_id", "events", "finished_rides", "open_rides", F.timestamp_millis("last_ms").alias("last_event_time"))
