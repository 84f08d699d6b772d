"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from locseq.llm import (languages, near_duplicates, personal_data, sequence_model,
                        )

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, taken string"


def sentence(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


def test_personal_data_patterns_and_repetition():
    field = personal_data.Field(np.log(np.full((1 << 16, 5), 0.2)), np.zeros((5, 5)), 9 * np.eye(5))
    # made-up addresses and numbers
    text = "Mail a.b@c.example.org or +1 (555) 010-9999, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111. Again 010-9999!"
    known, every = personal_data.all_spans(text, field)
    cut = lambda spans: [(personal_data.KINDS[k], text[s:e]) for s, e, k in spans]
    assert cut(known) == [("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert ("phone", "010-9999") in cut(every) and set(known) <= set(every)
    assert "@" not in personal_data.mask(text, every) and personal_data.all_spans("", field) == ([], [])


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(4)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = sequence_model.HiddenMarkov(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((5, 3)), 0))
    texts = [[0, 4, 2, 1], [3], [1, 1, 2]]
    expected = []
    for text in texts:
        total = 0.0
        for path in np.ndindex(*[3] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for i in range(1, len(text)):
                p *= model.move[path[i - 1], path[i]] * model.emit[text[i], path[i]]
            total += p
        expected.append(math.log10(total))
    flat, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    assert model.log10_likelihood(flat, bounds) == pytest.approx(expected)
    start, move, emit, likelihood = model.expected_counts(flat, bounds)
    assert (start.sum(), move.sum(), emit.sum(), likelihood) == pytest.approx((3, 5, 8, sum(expected)))


def test_every_move_of_a_long_text_counts():
    model = sequence_model.HiddenMarkov(np.array([0.1, 0.9]), np.array([[0.99, 0.01], [0.02, 0.98]]), np.array([[0.7, 0.4], [0.3, 0.6]]))
    start, move, emit, likelihood = model.expected_counts(np.arange(200) // 3 % 2, np.array([0, 200]))
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((1, 199, 200))
    assert likelihood == pytest.approx(model.log10_likelihood(np.arange(200) // 3 % 2, np.array([0, 200])).sum())
