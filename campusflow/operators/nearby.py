"""Events near each other in place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def ground_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two places in degrees, over the surface of a sphere."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_before(events: DataFrame, kind: str, radius_m: float, days: int) -> DataFrame:
    """Count each event's neighbours: others of its ``kind`` up to ``radius_m``
    away and dated from 0 to ``days`` days before it.

    ``events`` has ``kind``, ``lat``, ``lon`` and ``day``.  Returns a row for each
    different combination of these that has ``neighbours``, with ``since``, the
    earliest date among them.

    Events of the same kind, place and day are counted first and then compared
    as one, so a busy address makes no pairs of its own.  Places are points in
    space, cut into cubes twice as wide as the radius: whatever is near a place
    lies in one of the eight cubes around it, also at the poles and across
    longitude 180.  Time is cut likewise.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    sides = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = (events.groupBy(F.col(kind).alias("kind"), "lat", "lon", "day").agg(F.count("*").alias("events"))
             .withColumns({n: c * EARTH_RADIUS_M for n, c in sides.items()}).withColumn("t", F.unix_date("day").cast("double")).checkpoint())
    width = {**dict.fromkeys("xyz", 2.0 * radius_m + 1), "t": days + 1.0}
    cube = {f"c{n}": F.floor(F.col(n) / w) for n, w in width.items()}
    others = spots.select("kind", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("day").alias("day2"),
                          F.col("events").alias("events2"), *(c.alias(n) for n, c in cube.items()))
    around = spots.select("kind", "lat", "lon", "day", "events", *(F.array_distinct(F.array(
        F.floor((F.col(n) - reach) / width[n]), F.floor((F.col(n) + ahead) / width[n]))).alias(f"c{n}")
        for n, reach, ahead in (*((n, radius_m, radius_m) for n in "xyz"), ("t", days, 0))))
    for name in cube:
        around = around.withColumn(name, F.explode(name))
    pairs = around.join(others, ["kind", *cube]).where(
        F.col("day2").between(F.date_sub("day", days), F.col("day"))
        & (ground_distance_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= radius_m))
    itself = (F.col("lat") == F.col("lat2")) & (F.col("lon") == F.col("lon2")) & (F.col("day") == F.col("day2"))
    count = F.col("events2") - F.when(itself, 1).otherwise(0)
    return (pairs.where(count > 0).groupBy(F.col("kind").alias(kind), "lat", "lon", "day")
            .agg(F.sum(count).alias("neighbours"), F.min("day2").alias("since")))
