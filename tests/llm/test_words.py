"""Flat word arrays against Python's own splitting."""

import numpy as np
import pyarrow as pa

from locseq.llm.words import Texts, chunks

TEXTS = ["", "a", " a b\tc\n", "word", "end", "x y é ", "\n\n", "A b A b A b", "last  one", "a"]


def words_of(texts, column):
    return [bytes(texts.data[s:e]) for s, e in zip(texts.starts, texts.ends)]


def test_words_match_python_split():
    column = pa.array([t.encode() for t in TEXTS], pa.binary())
    texts = Texts(column)
    assert words_of(texts, column) == [w for t in TEXTS for w in t.encode().split()]
    assert texts.n_words.tolist() == [len(t.encode().split()) for t in TEXTS]
    assert texts.doc.tolist() == [i for i, t in enumerate(TEXTS) for _ in t.encode().split()]
    assert words_of(Texts(column.slice(3, 4)), column) == [w for t in TEXTS[3:7] for w in t.encode().split()]


def test_hashes_equal_exactly_for_equal_words_and_windows():
    column = pa.array([t.encode() for t in TEXTS], pa.binary())
    texts = Texts(column, lower=True)
    hashes, words = texts.word_hashes(), words_of(texts, column)
    assert len(set(hashes.tolist())) == len(set(words))
    assert {(w, h) for w, h in zip(words, hashes.tolist())}.__len__() == len(set(words))
    alone = Texts(pa.array([b"last"], pa.binary())).word_hashes()
    assert alone[0] == hashes[words.index(b"last")]
    first, windows = texts.windows(hashes, 2)
    seen = {}
    for i, h in zip(first.tolist(), windows.tolist()):
        assert texts.doc[i] == texts.doc[i + 1]
        assert seen.setdefault((words[i], words[i + 1]), h) == h
    assert len(first) == sum(max(0, len(t.encode().split()) - 1) for t in TEXTS)
    assert len(set(windows.tolist())) == len(seen)


def test_chunks_keep_all_rows_and_bound_bytes():
    batch = pa.record_batch({"text": pa.array([b"x" * n for n in (5, 5, 30, 1, 0, 0, 9)], pa.binary())})
    pieces = list(chunks(iter([batch, batch.slice(0, 0)]), limit=10))
    assert [p.num_rows for p in pieces] == [2, 1, 4]
    assert np.sum([p.num_rows for p in pieces]) == batch.num_rows
