"""Minimum-vertex polyline simplification.

A shortcut between two vertices is valid if every vertex it skips stays within the tolerance, and
the result is a path with the fewest shortcuts (H. Imai and M. Iri, "Polygonal approximations of a
curve", 1988). Each skipped vertex narrows the cone of directions that a shortcut may take, so the
search from a vertex stops as soon as its cone is empty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, transform

_INITIAL_LOOKAHEAD = 64

# Margin on either side of a cone boundary, in radians, to allow for floating-point error.
_ANGLE_TOLERANCE = 1e-7


def simplified_vertex_indices(line: Column, tolerance_m: float) -> Column:
    """Return the sorted vertex indices to keep, endpoints included, for a line in grid metres."""

    @arrow_udf("array<int>")
    def simplify(eastings: pa.Array, northings: pa.Array) -> pa.Array:
        vertices = eastings.flatten().to_numpy() + 1j * northings.flatten().to_numpy()
        end_offsets = np.cumsum(eastings.value_lengths().fill_null(0).to_numpy())
        indices = [
            find_minimal_vertices(polyline, tolerance_m)
            for polyline in np.split(vertices, end_offsets)[:-1]
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    return simplify(transform(line, lambda v: v[0]), transform(line, lambda v: v[1]))


def find_minimal_vertices(line: np.ndarray, tolerance: float) -> list[int]:
    """Find the vertex indices to keep by breadth-first search. Vertices are complex numbers."""
    last = len(line) - 1
    if last < 1:
        return list(range(len(line)))
    if _is_shortcut(line, tolerance):
        return [0, last]

    predecessors = np.full(len(line), -1)
    queue = [0]
    for start in queue:
        reached = start + _find_unvisited_shortcuts(
            line[start:], predecessors[start:], tolerance
        )
        predecessors[reached] = start
        if predecessors[last] >= 0:
            break
        queue.extend(reached[::-1].tolist())
    path = [last]
    while path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_unvisited_shortcuts(
    line: np.ndarray, predecessors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices of unvisited vertices reachable by a shortcut from the first vertex."""
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        offset = line[:lookahead] - line[0]
        distance = np.abs(offset)
        narrows_cone = distance > tolerance
        bearing = np.angle(offset * offset[narrows_cone.argmax()].conjugate())
        half_angle = np.full(len(offset), np.inf)
        half_angle[narrows_cone] = np.arcsin(tolerance / distance[narrows_cone])
        low = np.maximum.accumulate(bearing - half_angle)
        high = np.minimum.accumulate(bearing + half_angle)
        if lookahead >= len(line) or low[-1] > high[-1] + 2 * _ANGLE_TOLERANCE:
            break
        lookahead *= 4

    clearance = np.minimum(bearing - low, high - bearing)
    is_valid = (clearance >= -_ANGLE_TOLERANCE) & (predecessors[:lookahead] < 0)
    # The cone test is sufficient unless the line doubles back or is at the edge of the tolerance.
    needs_exact_check = (distance < np.maximum.accumulate(distance)) | (
        clearance < _ANGLE_TOLERANCE
    )
    for end in np.flatnonzero(is_valid & needs_exact_check):
        is_valid[end] = _is_shortcut(line[: end + 1], tolerance)
    return np.flatnonzero(is_valid[1:]) + 1


def _is_shortcut(vertices: np.ndarray, tolerance: float) -> bool:
    chord = vertices[-1] - vertices[0]
    skipped = vertices[1:-1] - vertices[0]
    projection = np.clip((skipped / chord).real, 0, 1) * chord if chord else 0
    return bool((np.abs(skipped - projection) <= tolerance).all())
