"""Trip geometry as column expressions: service-area box, grid cells, paths, distance, heading.

All functions take and return Columns (or DataFrames), so they run inside
whole-stage code generation. Coordinates are the stored FLOAT values widened
to double. The default area and grid describe New York City: longitude
-74.05 to -73.7, latitude 40.5 to 41.0, 250 x 400 cells of 0.0014 x 0.00125
degrees counted from the north-west corner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import in_range

KM_PER_DEGREE = 110.25


@dataclass(frozen=True)
class Area:
    """A lon/lat bounding box and the grid laid over it."""

    lon_west: float = -74.05
    lon_east: float = -73.7
    lat_south: float = 40.5
    lat_north: float = 41.0
    cell_lon: float = 0.0014
    cell_lat: float = 0.00125
    cols: int = 250
    rows: int = 400


NYC = Area()


def d(c: str | Column) -> Column:
    """A coordinate widened to double."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def in_area(lon: Column, lat: Column, area: Area = NYC) -> Column:
    """Inside the box, edges included; NaN and null are outside."""
    return in_range(lon, area.lon_west, area.lon_east) & in_range(lat, area.lat_south, area.lat_north)


def cell_x(lon: Column, area: Area = NYC) -> Column:
    return F.floor((lon - F.lit(area.lon_west)) / F.lit(area.cell_lon))


def cell_y(lat: Column, area: Area = NYC) -> Column:
    return F.floor((F.lit(area.lat_north) - lat) / F.lit(area.cell_lat))


def cell_id(lon: Column, lat: Column, area: Area = NYC) -> Column:
    """Grid cell ``x + cols * y`` of a point, or null outside the grid (NaN included)."""
    x, y = cell_x(lon, area), cell_y(lat, area)
    ok = (~F.isnan(lon)) & (~F.isnan(lat)) & (x >= 0) & (x < area.cols) & (y >= 0) & (y < area.rows)
    return F.when(ok, (x + F.lit(area.cols) * y).cast("int"))


def cell_center(cell: Column, area: Area = NYC) -> tuple[Column, Column]:
    """Centre ``(lon, lat)`` of a cell id."""
    x = F.pmod(cell, F.lit(area.cols))
    y = (cell / F.lit(area.cols)).cast("int")
    lon = F.lit(area.lon_west) + (x + F.lit(0.5)) * F.lit(area.cell_lon)
    lat = F.lit(area.lat_north) - (y + F.lit(0.5)) * F.lit(area.cell_lat)
    return lon, lat


def path_cells(x1: Column, y1: Column, x2: Column, y2: Column, area: Area = NYC) -> Column:
    """Cell ids whose open interior the centre-to-centre segment crosses, both end cells included.

    Walks the columns between the end cells; within a column strip the segment
    covers an open y-interval, and every row that interval meets is crossed.
    Arithmetic is exact in integers (y values scaled by twice the x distance), so
    a segment through a grid corner never picks up the cells that only touch it.
    """
    # Orient left to right.
    swap = x1 > x2
    ax, ay = F.when(swap, x2).otherwise(x1), F.when(swap, y2).otherwise(y1)
    bx, by = F.when(swap, x1).otherwise(x2), F.when(swap, y1).otherwise(y2)
    dx, dy = (bx - ax).cast("long"), (by - ay).cast("long")
    den = F.lit(2) * dx

    def scaled_y(x2_: Column) -> Column:
        # 2*dx*y at doubled x coordinate x2_ (the segment's y times the denominator).
        return (F.lit(2) * ay + 1) * dx + (x2_ - F.lit(2) * ax - 1) * dy

    def column_cells(c: Column) -> Column:
        left = F.greatest(F.lit(2) * c, F.lit(2) * ax + 1)
        right = F.least(F.lit(2) * c + 2, F.lit(2) * bx + 1)
        lo = F.least(scaled_y(left), scaled_y(right))
        hi = F.greatest(scaled_y(left), scaled_y(right))
        first_row = F.floor(lo / den).cast("long")
        last_row = (F.ceil(hi / den) - 1).cast("long")
        return F.transform(F.sequence(first_row, last_row), lambda r: (c + F.lit(area.cols) * r).cast("int"))

    vertical = F.transform(
        F.sequence(F.least(ay, by).cast("long"), F.greatest(ay, by).cast("long")),
        lambda r: (ax + F.lit(area.cols) * r).cast("int"),
    )
    walked = F.flatten(F.transform(F.sequence(ax.cast("long"), bx.cast("long")), column_cells))
    return F.when(dx == 0, vertical).otherwise(walked)


def path_cell_rows(df: DataFrame, x1: str, y1: str, x2: str, y2: str, area: Area = NYC) -> DataFrame:
    """One row per cell on the centre-to-centre path between two cells (``cell_id`` column).

    The same rule as ``path_cells``, evaluated as two flat explodes (grid columns, then
    the rows each column strip meets) over integer arithmetic, with no nested lambdas.
    """
    swap = F.col(x1) > F.col(x2)
    oriented = df.select(
        "*",
        F.when(swap, F.col(x2)).otherwise(F.col(x1)).cast("long").alias("_ax"),
        F.when(swap, F.col(y2)).otherwise(F.col(y1)).cast("long").alias("_ay"),
        F.when(swap, F.col(x1)).otherwise(F.col(x2)).cast("long").alias("_bx"),
        F.when(swap, F.col(y1)).otherwise(F.col(y2)).cast("long").alias("_by"),
    )
    strips = oriented.withColumn("_c", F.explode(F.sequence("_ax", "_bx")))
    ax, ay, bx, by, c = (F.col(n) for n in ("_ax", "_ay", "_bx", "_by", "_c"))
    dx, dy = bx - ax, by - ay
    den = F.lit(2) * dx

    def scaled_y(x2_: Column) -> Column:
        return (F.lit(2) * ay + 1) * dx + (x2_ - F.lit(2) * ax - 1) * dy

    left = F.greatest(F.lit(2) * c, F.lit(2) * ax + 1)
    right = F.least(F.lit(2) * c + 2, F.lit(2) * bx + 1)
    lo = F.least(scaled_y(left), scaled_y(right))
    hi = F.greatest(scaled_y(left), scaled_y(right))
    # A vertical path covers every row between the two cells; otherwise the strip's open y-range.
    first_row = F.when(dx == 0, F.least(ay, by)).otherwise(F.floor(lo / den)).cast("long")
    last_row = F.when(dx == 0, F.greatest(ay, by)).otherwise(F.ceil(hi / den) - 1).cast("long")
    cells = strips.withColumn("_r", F.explode(F.sequence(first_row, last_row)))
    return cells.withColumn("cell_id", (F.col("_c") + F.lit(area.cols) * F.col("_r")).cast("int")).drop(
        "_ax", "_ay", "_bx", "_by", "_c", "_r"
    )


def planar_distance_km(lon: Column, lat: Column, lon0: float, lat0: float) -> Column:
    """Distance on a local flat projection: 110.25 km per degree, longitude scaled by cos(lat)."""
    dlat = lat - F.lit(lat0)
    dlon = (lon - F.lit(lon0)) * F.cos(F.radians(lat))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def heading_degrees(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Compass-like heading from point 1 to 2 in [0, 360): 0 east, 90 south, 180 west, 270 north."""
    angle = -F.degrees(F.atan2(lat2 - lat1, (lon2 - lon1) * F.cos(F.radians(lat1))))
    return F.pmod(angle, F.lit(360.0))


def distinct_rides(rides: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ride id with ``cols`` (a ride's START and END rows agree on them)."""
    return rides.select("ride_id", *cols).dropDuplicates(["ride_id"])


def assembled(events: DataFrame, area: Area = NYC) -> DataFrame:
    """One row per ride of START and END events; copies count once.

    Where both events are there, all but the times is taken from START. Speed and distance are null
    where they have no meaning: no positive duration, or a coordinate that is no finite number.
    """
    row = F.struct(*[c for c in events.columns if c not in ("ride_id", "is_start")])
    rides = events.groupBy("ride_id").agg(F.min(F.when(F.col("is_start"), row)).alias("_start"), F.min(F.when(~F.col("is_start"), row)).alias("_end"))
    start_time, end_time = F.col("_start.event_time"), F.col("_end.event_time")
    rides = rides.select("ride_id", start_time.alias("start_time"), end_time.alias("end_time"), F.coalesce("_start", "_end").alias("r"))
    x1, y1, x2, y2 = (d(F.col(f"r.{c}")) for c in ("start_lon", "start_lat", "end_lon", "end_lat"))
    finite = F.lit(True)
    for value in (x1, y1, x2, y2):
        finite &= ~F.isnan(value) & (F.abs(value) < float("inf"))
    distance = KM_PER_DEGREE * F.sqrt((y1 - y2) * (y1 - y2) + F.pow((x1 - x2) * F.cos(F.radians(y2)), F.lit(2.0)))
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    return rides.select(
        "ride_id", "r.driver_id", "r.taxi_id", "r.passenger_cnt", "start_time", "end_time", seconds.alias("duration_s"),
        F.when(finite, distance).alias("distance_km"), F.when(seconds > 0, F.when(finite, distance) / (seconds / 3600)).alias("avg_kmh"),
        cell_id(x1, y1, area).alias("start_cell"), cell_id(x2, y2, area).alias("end_cell"),
    )
