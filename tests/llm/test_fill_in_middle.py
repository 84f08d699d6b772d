"""Cuts and outputs against plain string slices; restored texts against the originals."""

import hashlib

from locseq.llm import fill_in_middle as middle

LONG = "é𝄞ab<" * 40000
TEXTS = [None, "", "a", "<P", "has <M> inside", "<" * 65535 + "<S>", LONG] + ["one <S two P> three " * i for i in range(60)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key, text):
    n, drawn = len(text), sha(f"1:{key}")
    a, b, c, d = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, sha(text), text
    a, b = sorted((a % (n + 1), b % (n + 1)))
    prefix, mid, suffix = text[:a], text[a:b], text[b:]
    if d % 100 < 20:
        return n, "spm", a, b - a, sha(text), f"<S>{suffix}<P>{prefix}<M>{mid}"
    return n, "psm", a, b - a, sha(text), f"<P>{prefix}<S>{suffix}<M>{mid}"


def test_frames_are_read_where_needed():
    frames = middle.Frames.pack([LONG[:10], LONG[10:70000], LONG[70000:]])
    assert len(frames) == len(LONG) and max(b - a for a, b in zip([0, *frames.stops], frames.stops)) == middle.FRAME_UNITS
    for start, stop in [(0, 0), (5, 9), (65530, 65540), (65536, 131072), (1, len(LONG)), (len(LONG), len(LONG))]:
        assert "".join(frames.read(start, stop)) == LONG[start:stop]
    frames.data[0] = b"never read"
    assert "".join(frames.read(70000, 70010)) == LONG[70000:70010]
