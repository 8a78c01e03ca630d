"""Test line simplification against a brute-force reference implementation."""

import math
from itertools import accumulate, pairwise

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from streetpulse.operators.simplify import find_minimal_vertices
from tests.support.geometry import min_vertex_count, is_shortcut

STEPS = st.builds(complex, st.integers(-8, 12), st.integers(-6, 6))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(STEPS, max_size=30))
@example([0, 100, -50])
@example([0, 20, 20j, -20, -20j])
@example([0, 10 + 5j, 10 - 5j])
@example([0, 0, 0])
@example([3 + 2j * math.sin(n / 25) for n in range(300)])
def test_keeps_fewest_vertices_within_tolerance(steps):
    vertices = list(accumulate(steps))
    line = [(vertex.real, vertex.imag) for vertex in vertices]
    indices = find_minimal_vertices(np.array(vertices, dtype=complex), 5)
    assert indices[:1] + indices[-1:] == ([0, len(line) - 1] if line else [])
    assert all(a < b and is_shortcut(line, a, b, 5) for a, b in pairwise(indices))
    assert len(indices) == min_vertex_count(line, 5)
