"""Pure-Python geometry helpers for the brute-force reference implementations in the tests."""

from math import asin, cos, radians, sin, sqrt

METRES_PER_DEGREE = 111_194.9266


def haversine_distance_m(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    hav_lat, hav_lon = (sin(radians(b - a) / 2) ** 2 for a, b in zip(point_a, point_b))
    return (
        2
        * 6_371_000
        * asin(
            sqrt(
                hav_lat + cos(radians(point_a[0])) * cos(radians(point_b[0])) * hav_lon
            )
        )
    )


def latitude_north_by(distance_m: float) -> float:
    """Return the latitude `distance_m` metres north of the default test latitude (50 degrees)."""
    return 50 + distance_m / METRES_PER_DEGREE
