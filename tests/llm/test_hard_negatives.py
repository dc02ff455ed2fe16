"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from quaystream.llm import hard_negatives as H


def brute_force(rows, is_anchor):
    known = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector is not None and all(
                x is not None and np.isfinite(x) for x in vector):
            row = (label, np.floor(np.array([*vector, *[0.0] * (16 - len(vector))]) * 256).astype(int))
            known[key] = min(known.get(key, row), row, key=lambda r: (r[0], r[1].tolist()))
    out = set()
    for a in filter(is_anchor, known):
        label, v = known[a]
        scored = sorted((-int(v @ w), k, other) for k, (other, w) in known.items() if k != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, k) for n, k, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(a, positive, r + 1, k, -p, -n) for r, (n, k) in enumerate(fits)}
    return out


@pytest.mark.parametrize("cells", [(32, 8192), (2, 7)])
def test_equals_scoring_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(H, "CELL_WINDOWS", cells[0])
    monkeypatch.setattr(H, "CELL_ANCHORS", cells[1])
    monkeypatch.setattr(H, "WINDOW_ROWS", 20)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + rng.standard_normal(16) * rng.choice([0.2, 1])).tolist(), int(rng.integers(3)))
            for k in range(400)]
    rows += [(1000 + k, rows[10][1], k % 2) for k in range(60)]  # copies, so that scores tie
    rows += [(2000, None, 1), (2010, [0.0] * 16, 1), (2020, [1.0, None], 1), (2030, [float("nan")] * 16, 1),
             (2040, rows[0][1], None), (None, rows[0][1], 1), (2050, [3.0], 0), (2060, [], 2), (20, rows[3][1], 0),
             (2070, [1e5] * 16, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    got = [tuple(r) for r in H.hard_negatives(table, "vec_id % 10 = 0").collect()]
    want = brute_force(rows, lambda k: k % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300
    assert H.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_bounds_hold_and_exclude_far_windows():
    rng = np.random.default_rng(9)
    references = rng.standard_normal((8, 12))
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    anchors = np.round(rng.standard_normal((50, 12)) * 100)
    excluded = 0
    for _ in range(60):
        rows = np.round((references[rng.integers(8)] * 4 + rng.standard_normal((9, 12)) * 0.2) * rng.integers(1, 200))
        near, norms = H.angles(rows, references), np.linalg.norm(rows, axis=1)
        lower, upper = H.score_bounds(H.angles(anchors, references), np.linalg.norm(anchors, axis=1), near.min(axis=0),
                                      near.max(axis=0), norms.min(), norms.max())
        scores = anchors @ rows.T
        assert (lower <= scores.min(axis=1)).all() and (scores.max(axis=1) <= upper).all()
        excluded += (upper < np.linalg.norm(anchors, axis=1) * norms.max() / 2).sum()
    assert excluded > 1000
