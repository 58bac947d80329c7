"""Cell geometry: the cell dimension, centroids, lattice neighbours and coverage.

Cells sit on a lattice ``width`` cells wide: id = row * width + column + 1, so
id +/- 1 in the same row and id +/- width are neighbours.  The dimension holds
one row per cell, so it grows with the grid; joins against it are ordinary
shuffled joins that adaptive execution turns into broadcasts when it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATTICE_WIDTH = 100


def geometry_json(geometry: Column) -> Column:
    """GeoJSON text of a geometry struct (NULL fields kept), NULL for NULL."""
    return F.when(geometry.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(geometry, {"ignoreNullFields": "false"})
    )


def ring_centroid(geometry: Column, drop_closing_vertex: bool = True) -> Column:
    """(lon, lat) mean of the outer ring's vertices; NULL unless a non-empty Polygon.

    With ``drop_closing_vertex`` the last vertex is left out when it repeats the
    first, so a closed square's centroid is its centre.
    """
    ring = F.get(geometry["coordinates"], 0)
    n = F.size(ring)
    closed = (n > 1) & (F.get(ring, 0) == F.get(ring, n - 1))
    points = F.when(F.lit(drop_closing_vertex) & closed, F.slice(ring, 1, n - 1)).otherwise(ring)
    k = F.size(points)
    lon = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + F.get(p, 0)) / k
    lat = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + F.get(p, 1)) / k
    valid = (
        geometry.isNotNull()
        & (geometry["type"] == "Polygon")
        & F.coalesce(F.size(geometry["coordinates"]) > 0, F.lit(False))
        & F.coalesce(n > 0, F.lit(False))
    )
    return F.when(valid, F.struct(lon.alias("lon"), lat.alias("lat")))


def grid_dimension(features: DataFrame, drop_closing_vertex: bool = True) -> DataFrame:
    """One row per cell id: polygon text and centroid of its lowest-id feature.

    ``features`` is the flattened GeoJSON (``id``, ``properties.cellId``,
    ``geometry``).  The feature id is not the cell id.
    """
    picked = (
        features.where(F.col("properties.cellId").isNotNull())
        .groupBy(F.col("properties.cellId").alias("grid_id"))
        .agg(F.min_by(F.col("geometry"), F.col("id")).alias("geometry"))
    )
    centroid = ring_centroid(F.col("geometry"), drop_closing_vertex)
    return picked.select(
        "grid_id",
        centroid["lon"].alias("centroid_lon"),
        centroid["lat"].alias("centroid_lat"),
        geometry_json(F.col("geometry")).alias("geometry"),
    )


def polygon_geometry(features: DataFrame) -> DataFrame:
    """Per cell, the GeoJSON text of its lowest-id feature if that is a Polygon."""
    picked = (
        features.where(F.col("properties.cellId").isNotNull())
        .groupBy(F.col("properties.cellId").alias("grid_id"))
        .agg(F.min_by(F.col("geometry"), F.col("id")).alias("geometry"))
    )
    return picked.select(
        "grid_id",
        F.when(F.col("geometry.type") == "Polygon", geometry_json(F.col("geometry"))).alias("geometry"),
    )


def enrich_geometry(h: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of the cell-hour table to cell polygons; unmatched cells keep NULL."""
    return h.join(polygon_geometry(features), "grid_id", "left")


def same_row(a: Column, b: Column, width: int = LATTICE_WIDTH) -> Column:
    return F.floor((a - 1) / width) == F.floor((b - 1) / width)


def centroid_distance(dim: DataFrame, width: int = LATTICE_WIDTH) -> DataFrame:
    """Distance in degrees between centroids of every east and north neighbour pair."""
    located = dim.where(F.col("centroid_lon").isNotNull() & F.col("centroid_lat").isNotNull()).select(
        "grid_id", "centroid_lon", "centroid_lat"
    )
    a = located.select(
        F.col("grid_id").alias("grid_id_a"),
        F.col("centroid_lon").alias("lon_a"),
        F.col("centroid_lat").alias("lat_a"),
        F.explode(
            F.array(
                F.struct((F.col("grid_id") + 1).alias("b"), F.lit("EAST").alias("direction")),
                F.struct((F.col("grid_id") + width).alias("b"), F.lit("NORTH").alias("direction")),
            )
        ).alias("pair"),
    ).where((F.col("pair.direction") == "NORTH") | same_row(F.col("grid_id_a"), F.col("pair.b"), width))
    b = located.select(
        F.col("grid_id").alias("grid_id_b"), F.col("centroid_lon").alias("lon_b"), F.col("centroid_lat").alias("lat_b")
    )
    joined = a.join(b, F.col("pair.b") == F.col("grid_id_b"))
    return joined.select(
        "grid_id_a",
        "grid_id_b",
        F.col("pair.direction").alias("direction"),
        F.sqrt((F.col("lon_a") - F.col("lon_b")) ** 2 + (F.col("lat_a") - F.col("lat_b")) ** 2).alias("distance_deg"),
    )


def unmatched_grids(h: DataFrame, features: DataFrame) -> DataFrame:
    """Active cells with no feature at all in the geometry file."""
    present = features.select(F.col("properties.cellId").alias("grid_id")).where(F.col("grid_id").isNotNull())
    per_cell = h.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("active_hours"), F.sum("total_activity").alias("total_activity")
    )
    return per_cell.join(present, "grid_id", "left_anti").select("grid_id", "active_hours", "total_activity")


def idle_grids(features: DataFrame, h: DataFrame) -> DataFrame:
    """Cells of the geometry file that never appear in the cell-hour table."""
    counts = (
        features.where(F.col("properties.cellId").isNotNull())
        .groupBy(F.col("properties.cellId").alias("grid_id"))
        .agg(F.count(F.lit(1)).alias("feature_count"))
    )
    active = h.select("grid_id").distinct()
    return counts.join(active, "grid_id", "left_anti").select("grid_id", "feature_count")


def neighbor_offsets(grid_id: Column, width: int = LATTICE_WIDTH) -> Column:
    """Cells that count ``grid_id`` among their four lattice neighbours.

    The relation is symmetric, so each cell sends its value to these targets
    instead of every cell gathering from its neighbours; no wrap at row ends.
    """
    left, right = grid_id - 1, grid_id + 1
    return F.array_compact(
        F.array(
            F.when(same_row(grid_id, left, width), left),
            F.when(same_row(grid_id, right, width), right),
            F.when(grid_id >= 1, grid_id + width),
            grid_id - width,
        )
    )


def neighbor_comparison(at_hour: DataFrame, width: int = LATTICE_WIDTH) -> DataFrame:
    """Each cell's total against the mean total of its lattice neighbours.

    ``at_hour`` holds the cell-hour rows of one hour.  Every row is sent to the
    cells it neighbours and aggregated there (map-side partial aggregation),
    then joined back, so no cell gathers a list of neighbours.
    """
    sent = at_hour.select(F.explode(neighbor_offsets(F.col("grid_id"), width)).alias("grid_id"), "total_activity")
    received = sent.groupBy("grid_id").agg(
        F.count(F.lit(1)).cast("int").alias("neighbor_count"), F.avg("total_activity").alias("neighbor_mean")
    )
    out = at_hour.select("grid_id", "timestamp", "total_activity").join(received, "grid_id", "left")
    return out.select(
        "grid_id",
        "timestamp",
        "total_activity",
        F.coalesce(F.col("neighbor_count"), F.lit(0)).alias("neighbor_count"),
        F.coalesce(F.col("neighbor_mean"), F.lit(0.0)).alias("neighbor_mean"),
        (F.col("total_activity") - F.coalesce(F.col("neighbor_mean"), F.lit(0.0))).alias("difference"),
    )


#: Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0


def distance_km(lon: float, lat: float, lon_col: Column, lat_col: Column) -> Column:
    """Great-circle distance from a point to a column of positions (haversine formula)."""
    lat_a, lat_b = F.radians(F.lit(float(lat))), F.radians(lat_col)
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(lon_col - F.lit(float(lon))) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def cells_within_radius(dim: DataFrame, lon: float, lat: float, radius_km: float) -> DataFrame:
    """Cells whose centroid lies within ``radius_km`` of a point, with ``distance_km``.

    A band of latitudes, which a circle of this radius never leaves, is tested
    first; only cells in it need the trigonometry.
    """
    if not radius_km > 0:
        raise ValueError(f"the radius must be positive, got {radius_km!r}")
    band = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
    near = dim.where(F.col("centroid_lat").between(lat - band, lat + band) & F.col("centroid_lon").isNotNull())
    measured = near.select("grid_id", distance_km(lon, lat, F.col("centroid_lon"), F.col("centroid_lat")).alias("distance_km"))
    return measured.where(F.col("distance_km") <= radius_km)


def enrichment_coverage(h: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows before and after the geometry join, matched and unmatched cells, coverage %.

    ``dim`` is what :func:`enrich_geometry` joins (:func:`polygon_geometry`), so
    a cell counts as matched exactly when its rows get a geometry.
    """
    cells = h.groupBy("grid_id").agg(F.count(F.lit(1)).alias("rows"))
    flagged = cells.join(
        dim.where(F.col("geometry").isNotNull()).select("grid_id", F.lit(True).alias("matched")), "grid_id", "left"
    )
    out = flagged.agg(
        F.sum("rows").alias("rows_before"),
        F.sum("rows").alias("rows_after"),
        F.count(F.lit(1)).alias("distinct_grids"),
        F.count_if(F.col("matched").isNotNull()).alias("matched_grids"),
        F.count_if(F.col("matched").isNull()).alias("unmatched_grids"),
    )
    return out.withColumn(
        "coverage_pct",
        F.coalesce(F.try_divide(F.col("matched_grids") * 100.0, F.col("distinct_grids")), F.lit(0.0)),
    )
