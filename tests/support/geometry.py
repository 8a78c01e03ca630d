"""Pure-Python reference geometry, using different formulas from the library to cross-check it."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

Point = Sequence[float]


def haversine_distance(a: Point, b: Point) -> float:
    """Return the haversine distance in metres between two ``(lat, lon)`` positions."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_008.8
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def distance_to_segment(point: Point, start: Point, end: Point) -> float:
    """Return the distance from a point to the line segment between ``start`` and ``end``."""
    length = math.dist(start, end)
    to_start = math.dist(point, start)
    to_end = math.dist(point, end)
    if abs(to_start**2 - to_end**2) >= length**2:
        return min(to_start, to_end)
    (x, y), (x1, y1), (x2, y2) = point, start, end
    return abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / length


def is_shortcut(line: Sequence[Point], first: int, last: int, tolerance: float) -> bool:
    skipped = line[first + 1 : last]
    return all(
        distance_to_segment(p, line[first], line[last]) <= tolerance + 1e-9
        for p in skipped
    )


def min_vertex_count(line: Sequence[Point], tolerance: float) -> int:
    """Return the vertex count of the optimal line simplification, considering every shortcut."""
    min_counts = [1]
    for last in range(1, len(line)):
        starts = sorted(range(last), key=min_counts.__getitem__)
        min_counts.append(
            1
            + next(
                min_counts[i] for i in starts if is_shortcut(line, i, last, tolerance)
            )
        )
    return min_counts[-1] if line else 0


def shortest_path_lengths(edges: Iterable[tuple], sources: Iterable) -> dict:
    """Return the shortest distance from any source to each reachable node, using Dijkstra."""
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    distances = dict.fromkeys(sources, 0.0)
    queue = sorted((0.0, node) for node in distances)
    while queue:
        distance, node = heapq.heappop(queue)
        for neighbour, length in adjacency[node]:
            if distance + length < distances.get(neighbour, math.inf):
                distances[neighbour] = distance + length
                heapq.heappush(queue, (distances[neighbour], neighbour))
    return distances


def to_utm(lat: float, lon: float, zone: int, northern: bool) -> tuple[float, float]:
    """Convert degrees to UTM with Snyder's forward series ("Map Projections: A Working Manual")."""
    a = 6_378_137.0
    f = 1 / 298.257223563
    scale = 0.9996
    e2 = f * (2 - f)
    e_prime2 = e2 / (1 - e2)
    phi = math.radians(lat)
    normal_radius = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e_prime2 * math.cos(phi) ** 2
    w = math.radians((lon - (6 * zone - 183) + 180) % 360 - 180) * math.cos(phi)
    meridian_arc = a * (
        (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
        - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
        + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
        - 35 * e2**3 / 3072 * math.sin(6 * phi)
    )
    east = (
        w
        + (1 - t + c) * w**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * e_prime2) * w**5 / 120
    )
    north = (
        w**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * w**4 / 24
        + (61 - 58 * t + t * t + 600 * c - 330 * e_prime2) * w**6 / 720
    )
    northing = scale * (meridian_arc + normal_radius * math.tan(phi) * north)
    return 500_000 + scale * normal_radius * east, northing + (
        0 if northern else 10_000_000
    )
