"""Brute-force reference implementation for polygon union and intersection areas."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from tests.builders import Ring

Shape = Sequence[Ring]


def compute_intersection_area(*layers: Sequence[Shape]) -> float:
    """Return the area covered by at least one shape in every layer, summed over vertical slabs with no edge crossings."""
    edges = [
        (*sorted(endpoints), (layer_index, shape_index))
        for layer_index, shapes in enumerate(layers)
        for shape_index, rings in enumerate(shapes)
        for ring in rings
        for endpoints in pairwise(ring)
        if endpoints[0][0] != endpoints[1][0]
    ]

    def interpolate_y(edge: tuple, x: float) -> float:
        (x1, y1), (x2, y2), _ = edge
        return y1 + (x - x1) * (y2 - y1) / (x2 - x1)

    slab_bounds = {endpoint[0] for edge in edges for endpoint in edge[:2]}
    for edge_a, edge_b in combinations(edges, 2):
        xmin, xmax = max(edge_a[0][0], edge_b[0][0]), min(edge_a[1][0], edge_b[1][0])
        if xmin < xmax:
            dy_left, dy_right = (
                interpolate_y(edge_a, x) - interpolate_y(edge_b, x)
                for x in (xmin, xmax)
            )
            if dy_left * dy_right < 0:
                slab_bounds.add(xmin + (xmax - xmin) * dy_left / (dy_left - dy_right))
    area = 0.0
    for xmin, xmax in pairwise(sorted(slab_bounds)):
        xmid, active_shapes = (xmin + xmax) / 2, set()
        crossings = sorted(
            (interpolate_y(edge, xmid), edge[2])
            for edge in edges
            if edge[0][0] <= xmin and xmax <= edge[1][0]
        )
        for (y_low, shape_id), (y_high, _) in pairwise(crossings):
            active_shapes ^= {shape_id}
            if len({layer_index for layer_index, _ in active_shapes}) == len(layers):
                area += (xmax - xmin) * (y_high - y_low)
    return area
