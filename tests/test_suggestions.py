import os

import numpy as np
import pandas as pd
import pytest

from locseq.operators import product_search
from locseq.plans.graph import load_graph
from locseq.plans.vectors import user_vectors
from tests.local_table import LocalTable


def exact_answer(vectors, edges, k=10):
    """Per user, the ids of the ``k`` best non-friends and all scores, from all products."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], dtype=np.float64)
    friends = {frozenset(e) for e in edges}
    score = {i: dict(zip(ids, row)) for i, row in zip(ids, (x @ x.T).tolist())}
    best = {i: sorted((j for j in ids if j != i and frozenset((i, j)) not in friends), key=lambda j: (-score[i][j], j))[:k] for i in ids}
    return best, score


def check(rows, vectors, edges):
    best, score = exact_answer(vectors, edges)
    friends = {frozenset(e) for e in edges}
    got = {i: [] for i in vectors}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        got[r.user_id].append(r.friend_id)
        assert r.rank == len(got[r.user_id]) and r.friend_id != r.user_id
        assert frozenset((r.user_id, r.friend_id)) not in friends
        assert r.score == pytest.approx(score[r.user_id][r.friend_id], abs=1e-9)
    assert all(len(set(got[i])) == len(got[i]) == len(best[i]) for i in vectors)
    assert all(score[i][a] >= score[i][b] - 1e-9 for i in got for a, b in zip(got[i], got[i][1:]))
    found = sum(len(set(got[i]) & set(best[i])) for i in vectors)
    assert found >= 0.9 * sum(map(len, best.values()))


def test_full_batches_meet_the_cells_in_pieces():
    x = np.random.default_rng(1).normal(size=(3000, 3))
    found = list(product_search.with_cells(LocalTable(), np.eye(3))(iter([pd.DataFrame({"id": range(3000), "vector": list(x)})])))
    assert max(map(len, found)) <= product_search.MATCH_ROWS
    rows = pd.concat(found)
    assert rows["id"].tolist() == list(range(3000)) and np.array_equal(np.stack(rows["cells"])[:, 0], x.argmax(axis=1))
