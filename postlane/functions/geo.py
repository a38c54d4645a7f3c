"""Location-box predicates.

A box is (west, south, east, north) in degrees with inclusive edges.  When
west > east the box wraps across the 180th meridian; when south > north it is
empty.  Every predicate is null-safe: unknown coordinates never match.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    box_id: int
    name: str
    west: float
    south: float
    east: float
    north: float


def _edges(box) -> list:
    """West, south, east and north of a Box, or of a struct column with its fields."""
    return [F.lit(getattr(box, c)) for c in ("west", "south", "east", "north")]


def point_in_box(lon: Column, lat: Column, box: Box | Column) -> Column:
    """True when the point lies in the box, false otherwise (never null)."""
    west, south, east, north = _edges(box)
    in_lon = F.when(west <= east, lon.between(west, east)).otherwise((lon >= west) | (lon <= east))
    return F.coalesce((south <= north) & lat.between(south, north) & in_lon, F.lit(False))


def box_overlaps_box(place_box: Column, box: Box | Column) -> Column:
    """True when a place's box overlaps the box, touching edges included.

    Two plain boxes overlap when each starts before the other ends.  If one of
    them wraps across the 180th meridian, either of these is enough; two
    wrapping boxes always share the meridian itself.
    """
    west, south, east, north = _edges(box)
    w, s, e, n = (place_box[c] for c in ("west", "south", "east", "north"))
    in_lat = (south <= north) & (s <= north) & (n >= south)
    one_wraps = (w <= east) | (west <= e)
    in_lon = (F.when(w <= e, F.when(west <= east, (w <= east) & (west <= e)).otherwise(one_wraps))
              .otherwise(F.when(west <= east, one_wraps).otherwise(F.lit(True))))
    return F.coalesce(in_lat & in_lon, F.lit(False))


def located_in_box(geo: Column, place: Column, box: Box | Column) -> Column:
    """The exact point decides when present; otherwise the place's box."""
    by_point = point_in_box(geo["lon"], geo["lat"], box)
    by_place = box_overlaps_box(place["box"], box)
    return F.when(geo.isNotNull(), by_point).when(place.isNotNull(), by_place).otherwise(F.lit(False))


def match_via(geo: Column, place: Column, box: Box | Column) -> Column:
    """'point' or 'place' for a match, null for none."""
    return (F.when(geo.isNotNull(), F.when(point_in_box(geo["lon"], geo["lat"], box), F.lit("point")))
            .when(place.isNotNull(), F.when(box_overlaps_box(place["box"], box), F.lit("place"))))
