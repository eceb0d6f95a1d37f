"""Positions on the globe: reading coordinates and finding the nearest point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.text import parse_decimal_comma

EARTH_RADIUS_KM = 6371.0

# Edge lengths of the search cells, in earth radii.  Each is four times the one before;
# the last is wider than the globe, so everything is in neighbouring cells there.
CELL_SIZES = [4.0**k / 300 for k in range(6)]

_DEGREES = r"^\s*([0-9]{1,3})([NSEW])([0-9]{2})([0-9]{2})\s*$"


def parse_coordinate(name: str) -> Column:
    """Degrees from '-6,5', '-6.5' or '06S3853' (6 degrees 38 minutes 53 seconds south); else NULL."""
    degrees, side, minutes, seconds = (F.regexp_extract(name, _DEGREES, k) for k in range(1, 5))
    size = degrees.try_cast("int") + minutes.try_cast("int") / 60 + seconds.try_cast("int") / 3600
    return F.coalesce(parse_decimal_comma(name), F.when(side.isin("S", "W"), -size).otherwise(size))


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two positions in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    height = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), height)))


def _cells(reach: int) -> Column:
    """Cells (level, x, y, z) of every size around a position, up to ``reach`` cells away."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    around = [(x, y, z) for x in range(-reach, reach + 1) for y in range(-reach, reach + 1) for z in range(-reach, reach + 1)]
    steps = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(step, "xyz")]) for step in around])
    levels = [
        F.struct(F.lit(k).alias("level"), *[F.floor(p / size).cast("int").alias(n) for p, n in zip(place, "xyz")])
        for k, size in enumerate(CELL_SIZES)
    ]
    return F.flatten(F.transform(F.array(*levels), lambda c: F.transform(steps, lambda s: F.struct(
        c["level"].alias("level"), (c["x"] + s["x"]).alias("x"), (c["y"] + s["y"]).alias("y"), (c["z"] + s["z"]).alias("z")
    ))))


def nearest_gauge(stations: DataFrame, gauges: DataFrame) -> DataFrame:
    """station_id, gauge_code and distance_km of the nearest gauge; ties go to the smaller code.

    Both have latitude and longitude in degrees.  The globe is cut into cells of several
    sizes.  The smallest size at which a gauge lies in a neighbouring cell bounds the
    distance, so the nearest gauge is among the neighbours of the next larger size: two
    equality joins, and no station is compared with all gauges.
    """
    around = gauges.select("gauge_code", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.explode(_cells(1)).alias("cell"))
    placed = stations.select("station_id", "latitude", "longitude", F.explode(_cells(0)).alias("cell"))
    first = placed.join(around.select("cell").distinct(), "cell").groupBy("station_id", "latitude", "longitude").agg(F.min("cell.level").alias("_level"))
    wide = F.least(F.col("_level") + 1, F.lit(len(CELL_SIZES) - 1))
    searched = first.select("station_id", "latitude", "longitude", F.element_at(_cells(0), wide + 1).alias("cell"))
    near = searched.join(around, "cell").select("station_id", F.struct(distance_km("latitude", "longitude", "_lat", "_lon").alias("distance_km"), "gauge_code").alias("near"))
    return near.groupBy("station_id").agg(F.min("near").alias("near")).select("station_id", "near.gauge_code", "near.distance_km")


def storm_risk(registry: DataFrame, gauges: DataFrame, scored: DataFrame) -> DataFrame:
    """Peak rain and expected outages of every station, from its nearest gauge.

    ``scored`` has one row per gauge and hour, with its outage probability.
    """
    position = F.struct(parse_coordinate("latitude").alias("latitude"), parse_coordinate("longitude").alias("longitude"))
    read = registry.select("station_id", position.alias("at"))
    read = read.select("station_id", F.when(F.col("at.latitude").isNotNull() & F.col("at.longitude").isNotNull(), F.col("at")).alias("at"))
    stations = read.groupBy("station_id").agg(F.min("at").alias("at"))
    located = stations.where("at IS NOT NULL").select("station_id", "at.*")
    near = nearest_gauge(located, gauges.dropna(subset=["latitude", "longitude"]))
    rain = scored.groupBy("gauge_code").agg(F.max("rain_mm").alias("max_rain_mm"), F.sum("outage_probability").alias("expected_outages"))
    risk = near.join(rain, "gauge_code", "left").withColumn("expected_outages", F.coalesce("expected_outages", F.lit(0.0)))
    return stations.select("station_id").join(risk, "station_id", "left").select(
        "station_id", "gauge_code", "distance_km", "max_rain_mm", "expected_outages"
    )
