"""Great-circle distance using the haversine formula."""

from collections.abc import Sequence
from math import asin, cos, radians, sin, sqrt


def great_circle_km(origin: Sequence[float], destination: Sequence[float]) -> float:
    lat1, lon1, lat2, lon2 = map(radians, (*origin, *destination))
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + lon_term))
