"""Brute-force reference implementations used to verify the geometry operations."""

import math
from fractions import Fraction
from itertools import combinations


def ring_edges(ring):
    return list(zip(ring, ring[1:] + ring[:1], strict=True))


def side(a, b, point):
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def is_on_edge(point, a, b):
    in_bbox = all(min(a[n], b[n]) <= point[n] <= max(a[n], b[n]) for n in (0, 1))
    return in_bbox and side(a, b, point) == 0


def polygon_contains(polygon, point):
    crossings = 0
    for a, b in (edge for ring in polygon for edge in ring_edges(ring)):
        if is_on_edge(point, a, b):
            return False
        if (a[0] > point[0]) != (b[0] > point[0]):
            t = Fraction(point[0] - a[0]) / Fraction(b[0] - a[0])
            crossings += Fraction(a[1]) + t * Fraction(b[1] - a[1]) > point[1]
    return crossings % 2 == 1


def contains(outline, point):
    return any(polygon_contains(polygon, point) for polygon in outline)


def polygon_area(polygon):
    shell, *holes = (
        abs(sum(side(r[0], a, b) for a, b in ring_edges(r))) / 2 for r in polygon
    )
    return shell - sum(holes)


def clean_ring(ring):
    """Remove duplicate vertices and spikes one at a time. Return None if the ring is degenerate."""
    ring, unchanged, i = list(ring), 0, 0
    while len(ring) >= 3 and unchanged <= len(ring):
        i %= len(ring)
        next_vertex = ring[(i + 1) % len(ring)]
        if next_vertex in (ring[i], ring[i - 1]):
            del ring[i]
            unchanged = 0
        else:
            i, unchanged = i + 1, unchanged + 1
    if len(ring) < 3 or all(side(ring[0], ring[1], vertex) == 0 for vertex in ring):
        return None
    return [*ring, ring[0]]


def cleaned(outline):
    polygons = ([clean_ring(ring) for ring in polygon] for polygon in outline)
    return [[ring for ring in polygon if ring] for polygon in polygons if polygon[0]]


def crossing_count(outline):
    edges = [
        edge for polygon in outline for ring in polygon for edge in ring_edges(ring)
    ]
    return sum(
        side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
        for (a, b), (c, d) in combinations(edges, 2)
    )


def segment_distance(point, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy or 1)
    t = min(max(t, 0), 1)
    return math.dist(point, (a[0] + t * dx, a[1] + t * dy))


def is_valid_shortcut(ring, first, last, tolerance):
    skipped = ring[first + 1 : last]
    return all(
        segment_distance(v, ring[first], ring[last]) <= tolerance for v in skipped
    )


def min_vertex_count(ring, tolerance):
    pairs = combinations(range(len(ring)), 2)
    shortcuts = [pair for pair in pairs if is_valid_shortcut(ring, *pair, tolerance)]
    frontier, count = {0}, 1
    while count < min(4, len(ring)) or len(ring) - 1 not in frontier:
        frontier, count = {
            last for first, last in shortcuts if first in frontier
        }, count + 1
    return count


def haversine_km(a, b):
    """Return the great-circle distance in km between two dicts with `lon` and `lat` keys."""
    lon1, lat1, lon2, lat2 = map(math.radians, (a["lon"], a["lat"], b["lon"], b["lat"]))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def random_outlines(rng, count, lattice=8, max_vertices=9):
    """Generate outlines on a small lattice, so crossings and coincident vertices are common."""

    def random_ring():
        size = rng.randint(1, max_vertices)
        return [
            tuple(float(rng.randint(0, lattice)) for _ in "xy") for _ in range(size)
        ]

    return [
        [
            [random_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(count)
    ]
