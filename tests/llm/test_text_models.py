"""Letter models and rule statistics against plain counting."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from locseq.llm import quality, toxicity


def test_letter_ratios_follow_the_kneser_ney_formula():
    """Grams are numbered 10 * context + letter; the last digit of a context is its short context."""
    counts = {(11, 1): (3, 1), (11, 2): (0, 4), (12, 1): (2, 0), (21, 3): (0, 5), (31, 1): (1, 1)}
    rows = pd.DataFrame([(10 * c + x, c, 10 * (c % 10) + x, c % 10, *n) for (c, x), n in counts.items()],
                        columns=["gram", "context", "short_gram", "short_context", "toxic", "ordinary"])
    kinds = defaultdict(set)
    for c, x in counts:
        kinds[c % 10].add((c, x))

    def probability(c, x, label):
        shared = sum(y == x for _, y in kinds[c % 10]) / len(kinds[c % 10])
        seen = {y: n[label] for (d, y), n in counts.items() if d == c}
        total = sum(seen.values())
        if not total:
            return shared
        return max(seen.get(x, 0) - 0.75, 0) / total + 0.75 * sum(n > 0 for n in seen.values()) / total * shared

    grams, ratio, contexts, new_ratio = toxicity.letter_ratios(rows)
    for gram, value in zip(grams, ratio):
        assert value == pytest.approx(math.log(probability(gram // 10, gram % 10, 0) / probability(gram // 10, gram % 10, 1)), abs=1e-6)
    new = dict(zip(contexts, new_ratio))
    # letter 3 never follows context 11, and letter 2 never follows 31
    for c, x in ((11, 3), (31, 2)):
        assert new[c] == pytest.approx(math.log(probability(c, x, 0) / probability(c, x, 1)), abs=1e-6)


def test_unseen_letters_take_the_evidence_of_their_context():
    text = pa.array([b"abcd", b"", b"..."], pa.binary())
    letters = toxicity.Letters(text)
    contexts = letters.slots(toxicity.LONG, 0, toxicity.SLOT_BITS)
    grams = letters.slots(toxicity.LONG, 1, toxicity.SLOT_BITS)[:1]
    found = toxicity.evidence(text, grams, np.float32([1.0]), contexts[1:3], np.float32([0.5, 0.25]))
    assert found[0].tolist() == pytest.approx([1.75 / 4, 0.0, 1.75]) and not found[1:].any()


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_rule_statistics_equal_plain_counts():
    rng = np.random.default_rng(5)
    pieces = ["a", "b", "c", "\u00e9\u4e2d", "#", "<x>", " ", " ", "  ", "\n", "\n", "\t", "\r", "\x1c", "\u00a0", "|"]
    texts = ["", " ", "\n\n", "a\na\na", "word " * 50_000] + ["".join(rng.choice(pieces, rng.integers(1, 120))) for _ in range(500)]
    found = quality.rule_statistics(pa.record_batch({"text": pa.array([t.encode() for t in texts], pa.binary())}))
    got = np.column_stack([found[name] for name in quality.COUNTS])
    assert got.tolist() == [plain_statistics(t) for t in texts]


def test_a_row_far_from_all_others_is_the_most_anomalous():
    forest = quality.Forest.grow(np.append(np.random.default_rng(1).normal(size=2000), 50.0)[:, None])
    assert forest.anomaly(np.array([[50.0]]))[0] > forest.anomaly(np.linspace(-3, 3, 50)[:, None]).max()
