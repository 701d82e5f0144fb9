"""Wrapper around Spark's bundled JTS geometry library, used to verify overlays independently."""

from functools import reduce


class Jts:
    def __init__(self, spark):
        package = spark._jvm.org.locationtech.jts
        self.from_wkt = package.io.WKTReader().read
        self._polygons_of = package.geom.util.PolygonExtracter.getPolygons

    def multipolygon(self, outline):
        def wkt_list(items):
            return f"({', '.join(items)})"

        polygons = [
            wkt_list(wkt_list(f"{x!r} {y!r}" for x, y in r) for r in p) for p in outline
        ]
        return self.from_wkt(
            f"MULTIPOLYGON {wkt_list(polygons) if polygons else 'EMPTY'}"
        )

    def surface(self, outline):
        """Return the union of cleaned polygons under the even-odd rule, via fan triangulation."""
        geometry = self.multipolygon(outline)
        if geometry.isValid():
            return geometry

        def fill_even_odd(polygon):
            fans = (
                [r[0], *r[n : n + 2], r[0]]
                for r in polygon
                for n in range(1, len(r) - 2)
            )
            triangles = [
                t for t in (self.multipolygon([[fan]]) for fan in fans) if t.isValid()
            ]
            return reduce(self._in_exactly_one, triangles)

        return reduce(lambda acc, geom: acc.union(geom), map(fill_even_odd, outline))

    def _in_exactly_one(self, left, right):
        """Return the polygons of the symmetric difference.

        Rounding can leave zero-area lines in the result, which the next overlay would reject.
        """
        return left.getFactory().buildGeometry(
            self._polygons_of(left.symDifference(right))
        )
