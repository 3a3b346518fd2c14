"""Jobs over taxi ride START and END events (``ride_events``).

Per-driver running reports use balanced per-key positions (see
``eventlens.operators.sequence``); three busy drivers share a noticeable part
of all rides, and a plain per-driver window would put each in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.columns import in_range
from eventlens.operators import trips
from eventlens.operators.ranking import top_n, total_order
from eventlens.operators.sequence import keyed_scan

DRIVER = ["driver_id"]
# Event order within a driver (and globally): time, START before END, ride id.


def ride_order() -> list:
    """Event order: time, then START before END, then ride id (all ascending expressions)."""
    return [F.col("event_time"), ~F.col("is_start"), F.col("ride_id")]


def _rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "ride_events")


_DRIVER_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id) AS pos
           FROM ride_events)
"""

DRIVER_RUNNING_RIDE_COUNT_SQL = _DRIVER_SQL + """
SELECT driver_id, ride_id, is_start, event_time, pos AS running_count FROM r
"""


def driver_running_ride_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of ride events per driver, one row per event (START and END both count)."""
    r = _rides(spark, base_dir).select("driver_id", "ride_id", "is_start", "event_time")
    return keyed_scan(r, DRIVER, ride_order(), pos="running_count")


RUNNING_PASSENGER_REDUCE_SQL = _DRIVER_SQL + """
SELECT driver_id, ride_id, is_start, CASE WHEN pos = 1 THEN taxi_id ELSE 0 END AS field1,
       sum(passenger_cnt) OVER (PARTITION BY driver_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS running_passengers
FROM r
"""


def running_passenger_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed running reduce per driver: passenger sum so far; taxi id only on the first event."""
    r = _rides(spark, base_dir).select("driver_id", "ride_id", "is_start", "event_time", "taxi_id", "passenger_cnt")
    s = keyed_scan(r, DRIVER, ride_order(), sums={"running_passengers": F.col("passenger_cnt").cast("long")})
    return s.select(
        "driver_id",
        "ride_id",
        "is_start",
        F.when(F.col("pos") == 1, F.col("taxi_id")).otherwise(F.lit(0).cast("long")).alias("field1"),
        F.col("running_passengers").cast("long").alias("running_passengers"),
    )


COUNT_WINDOW_AVERAGE_SQL = _DRIVER_SQL + """
SELECT driver_id, CAST((pos + 1) // 2 AS BIGINT) AS pair_no, CAST(sum(passenger_cnt) // 2 AS BIGINT) AS mean_passengers
FROM r GROUP BY driver_id, (pos + 1) // 2 HAVING count(*) = 2
"""


def count_window_average(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Every ``n`` consecutive events of a driver emit the truncated mean passenger count."""
    r = _rides(spark, base_dir).select("driver_id", "ride_id", "is_start", "event_time", "passenger_cnt")
    s = keyed_scan(r, DRIVER, ride_order())
    grouped = s.groupBy("driver_id", F.floor((F.col("pos") - 1) / n).cast("long").alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("passenger_cnt").alias("_s")
    )
    return grouped.where(F.col("_n") == n).select(
        "driver_id", (F.col("_g") + 1).alias("pair_no"), (F.col("_s") / n).cast("long").alias("mean_passengers")
    )


EXPIRING_COUNT_WINDOW_AVERAGE_SQL = _DRIVER_SQL + """
, g AS (SELECT *, lag(event_time) OVER (PARTITION BY driver_id ORDER BY pos) AS prev_t FROM r),
s AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR event_time - prev_t >= INTERVAL 10 SECOND THEN 1 ELSE 0 END)
               OVER (PARTITION BY driver_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS seg FROM g),
i AS (SELECT *, row_number() OVER (PARTITION BY driver_id, seg ORDER BY pos) - 1 AS idx,
             lag(passenger_cnt) OVER (PARTITION BY driver_id, seg ORDER BY pos) AS prev_p,
             lag(ride_id) OVER (PARTITION BY driver_id, seg ORDER BY pos) AS prev_ride FROM s)
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY pos) AS pair_no,
       prev_ride AS first_ride_id, CAST((prev_p + passenger_cnt) // 2 AS BIGINT) AS mean_passengers
FROM i WHERE idx % 2 = 1
"""


def expiring_count_window_average(spark: SparkSession, base_dir: str, ttl_s: int = 10) -> DataFrame:
    """Count-of-two means per driver where a pending first event expires ``ttl_s`` after it was written.

    The pending event is always the driver's previous event, so the scan reduces to
    segments: a gap of at least ``ttl_s`` to the previous event starts a new segment,
    and inside a segment events pair up two by two.
    """
    r = _rides(spark, base_dir).select("driver_id", "ride_id", "is_start", "event_time", "passenger_cnt")
    prev = keyed_scan(r, DRIVER, ride_order(), prevs=["event_time", "ride_id", "passenger_cnt"], keep_block=True)
    starts = ~F.col("has_prev") | (
        F.unix_micros("event_time") - F.unix_micros("prev_event_time") >= F.lit(ttl_s * 1_000_000)
    )
    flagged = prev.withColumn("_start_pos", F.when(starts, F.col("pos")))
    seg = keyed_scan(
        flagged, DRIVER, [F.col("pos")], maxes={"_seg_start": F.col("_start_pos")}, pos="_p2", ties=False,
        reuse_block=True, keep_block=True,
    )
    pairs = seg.where(((F.col("pos") - F.col("_seg_start")) % 2) == 1)
    numbered_pairs = keyed_scan(pairs, DRIVER, [F.col("pos")], pos="pair_no", ties=False, reuse_block=True)
    return numbered_pairs.select(
        "driver_id",
        "pair_no",
        F.col("prev_ride_id").alias("first_ride_id"),
        ((F.col("prev_passenger_cnt") + F.col("passenger_cnt")) / 2).cast("long").alias("mean_passengers"),
    )


LONG_RIDE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ride_id, is_start, event_time, driver_id FROM ride_events),
s AS (SELECT ride_id, min(event_time) AS start_time, arg_min(driver_id, event_time) AS driver_id FROM r WHERE is_start GROUP BY ride_id),
e AS (SELECT ride_id, min(event_time) AS end_time FROM r WHERE NOT is_start GROUP BY ride_id)
SELECT s.ride_id, s.driver_id, s.start_time,
       CASE WHEN e.end_time IS NULL THEN 'no_end' ELSE 'long' END AS reason
FROM s LEFT JOIN e USING (ride_id)
WHERE e.end_time IS NULL OR e.end_time > s.start_time + INTERVAL 2 HOUR
"""


def long_ride_alerts(spark: SparkSession, base_dir: str, limit_s: int = 7200) -> DataFrame:
    """Rides over two hours long, or whose END is missing; exactly two hours is not reported."""
    r = _rides(spark, base_dir)
    per_ride = r.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), F.col("event_time"))).alias("start_time"),
        F.min_by(F.when(F.col("is_start"), F.col("driver_id")), F.when(F.col("is_start"), F.col("event_time"))).alias("driver_id"),
        F.min(F.when(~F.col("is_start"), F.col("event_time"))).alias("end_time"),
    )
    started = per_ride.where(F.col("start_time").isNotNull())
    too_long = F.unix_micros("end_time") - F.unix_micros("start_time") > F.lit(limit_s * 1_000_000)
    return started.where(F.col("end_time").isNull() | too_long).select(
        "ride_id",
        "driver_id",
        "start_time",
        F.when(F.col("end_time").isNull(), F.lit("no_end")).otherwise(F.lit("long")).alias("reason"),
    )


RIDE_EVENT_ORDERING_SQL = """
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id) AS pos, ride_id, is_start, event_time
FROM ride_events
"""


def ride_event_ordering(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ride events in time order (START before END on ties) with their 1-based position."""
    r = _rides(spark, base_dir).select("ride_id", "is_start", "event_time")
    return total_order(r, ride_order()).select("pos", "ride_id", "is_start", "event_time")


_BOX = "BETWEEN -74.05 AND -73.7"
RIDES_IN_AREA_SQL = f"""
SELECT DISTINCT ride_id, driver_id FROM ride_events
WHERE CAST(start_lon AS DOUBLE) {_BOX} AND CAST(end_lon AS DOUBLE) {_BOX}
  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND NOT isnan(start_lon) AND NOT isnan(end_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lat)
"""


def rides_in_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides that start and end inside the service area's box (edges included)."""
    d = trips.d
    keep = trips.in_area(d("start_lon"), d("start_lat")) & trips.in_area(d("end_lon"), d("end_lat"))
    return trips.distinct_rides(_rides(spark, base_dir).where(keep), ["driver_id"])


_CELL_SQL = """
WITH r AS (SELECT DISTINCT ride_id, CAST(start_lon AS DOUBLE) AS lon, CAST(start_lat AS DOUBLE) AS lat FROM ride_events),
c AS (SELECT ride_id, floor((lon + 74.05) / 0.0014) AS x, floor((41.0 - lat) / 0.00125) AS y FROM r
      WHERE NOT isnan(lon) AND NOT isnan(lat)),
g AS (SELECT CAST(x + 250 * y AS INTEGER) AS cell_id, count(*) AS rides FROM c
      WHERE x >= 0 AND x < 250 AND y >= 0 AND y < 400 GROUP BY 1)
"""

GRID_DENSITY_SQL = _CELL_SQL + "SELECT cell_id, rides FROM g"


def _start_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cell = trips.cell_id(trips.d("start_lon"), trips.d("start_lat"))
    inside = _rides(spark, base_dir).withColumn("cell_id", cell).where(F.col("cell_id").isNotNull())
    return trips.distinct_rides(inside, ["cell_id"])


def grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides starting in each grid cell."""
    return _start_cells(spark, base_dir).groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides"))


GRID_HOTSPOTS_SQL = _CELL_SQL + """
SELECT CAST(rk AS INTEGER) AS rank, cell_id, rides,
       CAST(-74.05 AS DOUBLE) + (cell_id % 250 + 0.5) * CAST(0.0014 AS DOUBLE) AS center_lon,
       CAST(41.0 AS DOUBLE) - (cell_id // 250 + 0.5) * CAST(0.00125 AS DOUBLE) AS center_lat
FROM (SELECT *, row_number() OVER (ORDER BY rides DESC, cell_id) AS rk FROM g) WHERE rk <= 10
"""


def grid_hotspots(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` cells where most rides start, with their centre coordinates."""
    ranked = top_n(grid_density(spark, base_dir), [], [F.col("rides").desc(), F.col("cell_id").asc()], n)
    lon, lat = trips.cell_center(F.col("cell_id"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "cell_id", "rides", lon.alias("center_lon"), lat.alias("center_lat"))


def route_cell_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides passing through each grid cell on the straight path from start cell to end cell."""
    r = trips.distinct_rides(_rides(spark, base_dir), ["start_lon", "start_lat", "end_lon", "end_lat"])
    d = trips.d
    cells = r.select(
        "ride_id",
        trips.cell_id(d("start_lon"), d("start_lat")).alias("c1"),
        trips.cell_id(d("end_lon"), d("end_lat")).alias("c2"),
    ).where(F.col("c1").isNotNull() & F.col("c2").isNotNull())
    cols = trips.NYC.cols
    ends = cells.select(
        "ride_id",
        F.pmod("c1", F.lit(cols)).alias("x1"), (F.col("c1") / cols).cast("int").alias("y1"),
        F.pmod("c2", F.lit(cols)).alias("x2"), (F.col("c2") / cols).cast("int").alias("y2"),
    )
    passed = trips.path_cell_rows(ends, "x1", "y1", "x2", "y2")
    return passed.groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides"))


# The path rule stated over the rectangle between the end cells instead of a walk: a cell is passed if the
# line between the two centres runs through its inside.
ROUTE_CELL_TRAFFIC_SQL = """
WITH p AS (
  SELECT ride_id, (CAST(start_lon AS DOUBLE) + 74.05) / CAST(0.0014 AS DOUBLE) AS east1, (41.0 - CAST(start_lat AS DOUBLE)) / CAST(0.00125 AS DOUBLE) AS south1,
         (CAST(end_lon AS DOUBLE) + 74.05) / CAST(0.0014 AS DOUBLE) AS east2, (41.0 - CAST(end_lat AS DOUBLE)) / CAST(0.00125 AS DOUBLE) AS south2
  FROM ride_events),
r AS (
  SELECT DISTINCT ride_id, CAST(floor(east1) AS BIGINT) AS x1, CAST(floor(south1) AS BIGINT) AS y1, CAST(floor(east2) AS BIGINT) AS x2, CAST(floor(south2) AS BIGINT) AS y2
  FROM p
  WHERE east1 >= 0 AND east1 < 250 AND east2 >= 0 AND east2 < 250 AND south1 >= 0 AND south1 < 400 AND south2 >= 0 AND south2 < 400),
xs AS (SELECT *, {explode}({series}(least(x1, x2), greatest(x1, x2))) AS x FROM r),
c AS (SELECT *, {explode}({series}(least(y1, y2), greatest(y1, y2))) AS y FROM xs)
SELECT CAST(x + 250 * y AS INTEGER) AS cell_id, count(DISTINCT ride_id) AS rides
FROM c
WHERE (x = x1 AND y = y1) OR (x = x2 AND y = y2)
   OR 2 * abs((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)) < abs(x2 - x1) + abs(y2 - y1)
GROUP BY 1
"""
# The same statement in the words of Spark and of DuckDB, which name the unfolding of a range differently.
ROUTE_CELL_TRAFFIC_SPARK_SQL = ROUTE_CELL_TRAFFIC_SQL.format(explode="explode", series="sequence")
ROUTE_CELL_TRAFFIC_DUCKDB_SQL = ROUTE_CELL_TRAFFIC_SQL.format(explode="unnest", series="generate_series")


def route_cell_traffic_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides passing each grid cell, as one SQL statement over the ride events."""
    return spark.sql(ROUTE_CELL_TRAFFIC_SPARK_SQL.replace("FROM ride_events", "FROM {ride_events}"), ride_events=tables.load(spark, base_dir, "ride_events"))


RIDES_NEAR_POINT_SQL = """
WITH p AS (SELECT ride_id, is_start,
                  CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
                  CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ride_events),
d AS (SELECT ride_id, is_start, 110.25 * sqrt((lat - 40.75) ^ 2 + ((lon + 73.98) * cos(radians(lat))) ^ 2) AS distance_km
      FROM p WHERE NOT isnan(lon) AND NOT isnan(lat))
SELECT * FROM d WHERE distance_km <= 2.0
"""


def rides_near_point(
    spark: SparkSession, base_dir: str, lon0: float = -73.98, lat0: float = 40.75, km: float = 2.0
) -> DataFrame:
    """Ride events within ``km`` of a point: START events by start point, END events by end point."""
    r = _rides(spark, base_dir)
    lon = F.when(F.col("is_start"), trips.d("start_lon")).otherwise(trips.d("end_lon"))
    lat = F.when(F.col("is_start"), trips.d("start_lat")).otherwise(trips.d("end_lat"))
    pts = r.select("ride_id", "is_start", lon.alias("lon"), lat.alias("lat")).where(
        ~F.isnan("lon") & ~F.isnan("lat")
    )
    # Cheap box test first; the distance is only computed for nearby points.
    margin = km / trips.KM_PER_DEGREE
    near_box = in_range(F.col("lat"), lat0 - margin, lat0 + margin)
    out = pts.where(near_box).select(
        "ride_id", "is_start", trips.planar_distance_km(F.col("lon"), F.col("lat"), lon0, lat0).alias("distance_km")
    )
    return out.where(F.col("distance_km") <= km)


DIRECTION_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT ride_id, CAST(start_lon AS DOUBLE) AS x1, CAST(start_lat AS DOUBLE) AS y1,
                  CAST(end_lon AS DOUBLE) AS x2, CAST(end_lat AS DOUBLE) AS y2 FROM ride_events),
a AS (SELECT -degrees(atan2(y2 - y1, (x2 - x1) * cos(radians(y1)))) AS raw FROM r
      WHERE NOT (isnan(x1) OR isnan(y1) OR isnan(x2) OR isnan(y2)) AND NOT (x1 = x2 AND y1 = y2))
SELECT CAST(CASE WHEN isnan(raw) THEN NULL ELSE floor((((raw % 360) + 360) % 360) / 45) END AS INTEGER) AS sector,
       count(*) AS rides
FROM a WHERE NOT isnan(raw) GROUP BY 1
"""


def direction_histogram(spark: SparkSession, base_dir: str, sectors: int = 8) -> DataFrame:
    """Rides per compass sector of their start-to-end heading (0 east, 90 south, 180 west, 270 north)."""
    d = trips.d
    valid = ~(F.isnan("start_lon") | F.isnan("start_lat") | F.isnan("end_lon") | F.isnan("end_lat"))
    moved = ~((d("start_lon") == d("end_lon")) & (d("start_lat") == d("end_lat")))
    heading = trips.heading_degrees(d("start_lon"), d("start_lat"), d("end_lon"), d("end_lat"))
    width = 360.0 / sectors
    headed = _rides(spark, base_dir).where(valid & moved).withColumn("sector", F.floor(heading / F.lit(width)).cast("int"))
    return (
        trips.distinct_rides(headed, ["sector"])
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


FN_MATH_SQL = """
SELECT ride_id, is_start, ride_id % 2 AS parity, CAST(passenger_cnt // 2 AS INTEGER) AS half_int,
       passenger_cnt / 2.0 AS half,
       abs(CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) AS abs_dlon,
       sqrt((CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) ^ 2 + (CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) ^ 2) AS span_deg,
       degrees(atan2(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE), CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE))) AS angle_deg
FROM ride_events
"""


def fn_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Math functions over ride events: remainder, integer and real division, abs, sqrt, angle."""
    r = _rides(spark, base_dir)
    d = trips.d
    dlon, dlat = d("end_lon") - d("start_lon"), d("end_lat") - d("start_lat")
    return r.select(
        "ride_id",
        "is_start",
        (F.col("ride_id") % 2).alias("parity"),
        (F.col("passenger_cnt").cast("int") / 2).cast("int").alias("half_int"),
        (F.col("passenger_cnt").cast("double") / 2).alias("half"),
        F.abs(dlon).alias("abs_dlon"),
        F.sqrt(dlon * dlon + dlat * dlat).alias("span_deg"),
        F.degrees(F.atan2(dlat, dlon)).alias("angle_deg"),
    )


FN_COMPARE_LOGIC_SQL = """
SELECT ride_id, is_start,
       coalesce(NOT isnan(start_lon) AND NOT isnan(start_lat)
                AND CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false) AS start_in_box,
       is_start AND passenger_cnt >= 3 AS group_ride,
       CASE WHEN passenger_cnt = 0 THEN 'empty' WHEN passenger_cnt <= 2 THEN 'small' ELSE 'large' END AS size_class,
       NOT is_start AS not_start
FROM ride_events
"""


def fn_compare_logic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparisons, boolean logic and conditionals over ride events."""
    r = _rides(spark, base_dir)
    return r.select(
        "ride_id",
        "is_start",
        trips.in_area(trips.d("start_lon"), trips.d("start_lat")).alias("start_in_box"),
        (F.col("is_start") & (F.col("passenger_cnt") >= 3)).alias("group_ride"),
        F.when(F.col("passenger_cnt") == 0, "empty")
        .when(F.col("passenger_cnt") <= 2, "small")
        .otherwise("large")
        .alias("size_class"),
        (~F.col("is_start")).alias("not_start"),
    )


TRIP_TABLE_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY ride_id, is_start) AS copy FROM ride_events),
b AS (SELECT coalesce(s.ride_id, e.ride_id) AS ride_id, s.event_time AS start_time, e.event_time AS end_time,
             CASE WHEN s.ride_id IS NULL THEN e ELSE s END AS r
      FROM (SELECT * FROM e WHERE is_start AND copy = 1) s FULL JOIN (SELECT * FROM e WHERE NOT is_start AND copy = 1) e ON s.ride_id = e.ride_id),
c AS (SELECT ride_id, start_time, end_time, r.driver_id, r.taxi_id, r.passenger_cnt, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
             CAST(r.start_lon AS DOUBLE) AS x1, CAST(r.start_lat AS DOUBLE) AS y1, CAST(r.end_lon AS DOUBLE) AS x2, CAST(r.end_lat AS DOUBLE) AS y2 FROM b),
d AS (SELECT *, CASE WHEN isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
                     THEN 110.25 * sqrt(pow(y1 - y2, 2) + pow((x1 - x2) * cos(radians(y2)), 2)) END AS distance_km FROM c),
g AS (SELECT *, floor((x1 + 74.05) / 0.0014) AS cx1, floor((41.0 - y1) / 0.00125) AS cy1, floor((x2 + 74.05) / 0.0014) AS cx2, floor((41.0 - y2) / 0.00125) AS cy2 FROM d)
SELECT ride_id, driver_id, taxi_id, passenger_cnt, start_time, end_time, duration_s, distance_km,
       CASE WHEN duration_s > 0 THEN distance_km / (duration_s / 3600) END AS avg_kmh,
       CASE WHEN cx1 >= 0 AND cx1 < 250 AND cy1 >= 0 AND cy1 < 400 THEN CAST(cx1 + 250 * cy1 AS INTEGER) END AS start_cell,
       CASE WHEN cx2 >= 0 AND cx2 < 250 AND cy2 >= 0 AND cy2 < 400 THEN CAST(cx2 + 250 * cy2 AS INTEGER) END AS end_cell
FROM g
"""


def trip_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One trip per ride from its START and END events, with duration, distance, speed and grid cells.

    One aggregate with a partial step, so a ride that is delivered many times is reduced before the shuffle.
    """
    return trips.assembled(tables.load(spark, base_dir, "ride_events"))


FLEET_PEAK_LOAD_SQL = """
WITH r AS (SELECT ride_id, min(event_time) FILTER (is_start) AS s, min(event_time) FILTER (NOT is_start) AS e FROM ride_events GROUP BY ride_id),
k AS (SELECT * FROM r WHERE e > s),
m AS (SELECT s AS moment, 1 AS d FROM k UNION ALL SELECT e, -1 FROM k),
p AS (SELECT moment, CAST(sum(d) AS BIGINT) AS d, count_if(d = 1) AS started, count_if(d = -1) AS ended FROM m GROUP BY moment),
l AS (SELECT *, date_trunc('hour', moment) AS hour_start, CAST(sum(d) OVER (ORDER BY moment) AS BIGINT) AS load FROM p),
h AS (SELECT hour_start, CAST(sum(started) AS BIGINT) AS started, CAST(sum(ended) AS BIGINT) AS ended,
             max(load) AS peak, min(moment) AS first_at, arg_min(load - d, moment) AS carried FROM l GROUP BY hour_start)
SELECT hour_start, started, ended, CASE WHEN first_at > hour_start THEN greatest(peak, carried) ELSE peak END AS peak_rides,
       CASE WHEN first_at > hour_start AND carried >= peak THEN hour_start
            ELSE (SELECT min(moment) FROM l WHERE l.hour_start = h.hour_start AND l.load = h.peak) END AS peak_time
FROM h
"""


def fleet_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hour in which a ride starts or ends, the highest number of rides under way at one moment.

    Starts and ends are summed up per moment first; the running load is then a scan over moments in
    blocks, so no task reads the whole history.
    """
    rides = trips.assembled(tables.load(spark, base_dir, "ride_events")).where("end_time > start_time")
    marks = F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"))))
    change = F.col("mark.change")
    moments = rides.select(marks.alias("mark")).groupBy(F.col("mark.at").alias("at")).agg(
        F.sum(change).alias("change"), F.count_if(change == 1).alias("started"), F.count_if(change == -1).alias("ended")
    )
    loads = keyed_scan(moments, [], [F.col("at")], sums={"rides": F.col("change")}, ties=False)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    # The load at the full hour is what the moments before it have left, unless one lies on it.
    carried = F.struct(F.col("hour_start").alias("at"), (F.col("rides") - F.col("change")).alias("rides"))
    own = F.struct("at", "rides")
    at_start = F.min_by(F.when(F.col("at") > F.col("hour_start"), carried).otherwise(own), "at")
    best = F.max_by(own, F.struct("rides", -F.unix_micros("at")))
    hours = loads.withColumn("hour_start", hour).groupBy("hour_start").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), at_start.alias("first"), best.alias("best")
    )
    peak = F.when(F.col("first.rides") >= F.col("best.rides"), F.col("first")).otherwise(F.col("best"))
    return hours.withColumn("peak", peak).select(
        "hour_start", "started", "ended", F.col("peak.rides").cast("long").alias("peak_rides"), F.col("peak.at").alias("peak_time")
    )
