"""Fill-in-the-middle examples: documents cut in three and put together in another order.

A text is stored as seekable frames: pieces of at most 65,536 code points, each compressed
on its own, with the number of code points up to its end. A reader decompresses only the
frames it needs, one at a time, so a cut may be taken anywhere in a text of any length, and
stored texts can be cut anew for every epoch with another seed.

The cuts and the form come from a hash of the seed and the document's id. ``psm`` puts the
parts as prefix, suffix, middle and ``spm`` as suffix, prefix, middle, each behind its
marker; ``plain`` leaves a text as it is. Texts that hold a marker stay plain, so every
output can be turned back. Null texts count as empty and null ids as empty ids; repeated
rows are cut alike.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locseq.llm.words import map_texts

FRAME_UNITS = 1 << 16
LEVEL = 1
ROWS = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = re.compile(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
PLAIN_PERCENT, SPM_PERCENT = 10, 20
STORED = "array<struct<stop: bigint, data: binary>>"
ARROW_FRAMES = pa.list_(pa.struct([("stop", pa.int64()), ("data", pa.binary())]))


@dataclass
class Frames:
    """A text as compressed pieces; ``stops`` counts the code points up to each one's end."""

    stops: list[int] = field(default_factory=list)
    data: list[bytes] = field(default_factory=list)

    @classmethod
    def pack(cls, pieces: Iterable[str]) -> Frames:
        """Frames of the text that the pieces make, holding no more than one frame uncompressed."""
        out, waiting, units = cls(), [], 0
        for piece in pieces:
            for at in range(0, len(piece), FRAME_UNITS):
                part = piece[at:at + FRAME_UNITS]
                room = FRAME_UNITS - units
                waiting.append(part[:room])
                units += len(part)
                if units >= FRAME_UNITS:
                    out._append("".join(waiting))
                    waiting, units = [part[room:]], units - FRAME_UNITS
        if units:
            out._append("".join(waiting))
        return out

    def _append(self, text: str) -> None:
        self.stops.append(len(self) + len(text))
        self.data.append(zstandard.ZstdCompressor(level=LEVEL).compress(text.encode("utf-8", "surrogateescape")))

    def __len__(self) -> int:
        return self.stops[-1] if self.stops else 0

    def read(self, start: int, stop: int) -> Iterator[str]:
        """The text from one code point to another, frame by frame."""
        at = bisect_right(self.stops, start)
        while at < len(self.stops) and start < stop:
            first = self.stops[at - 1] if at else 0
            text = zstandard.ZstdDecompressor().decompress(self.data[at]).decode("utf-8", "surrogateescape")
            yield text[start - first:stop - first]
            start, at = self.stops[at], at + 1

    def markers(self) -> Iterator[tuple[int, str]]:
        """Place and text of every marker, those across two frames included."""
        tail, done = "", 0
        for text in self.read(0, len(self)):
            text = tail + text
            yield from ((done + m.start(), m[0]) for m in MARKER.finditer(text))
            # too short for a marker of its own
            tail = text[-2:]
            done += len(text) - len(tail)


@dataclass
class Cut:
    form: str
    first: int = 0
    second: int = 0


def draw_cut(text: Frames, key: str, seed: int) -> Cut:
    """Form and cuts of a text, the same for equal keys, seeds and lengths."""
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, three, four = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not n or three % 100 >= 100 - PLAIN_PERCENT or next(text.markers(), None):
        return Cut("plain")
    return Cut("spm" if four % 100 < SPM_PERCENT else "psm", *sorted((one % (n + 1), two % (n + 1))))


def reorder(text: Frames, cut: Cut) -> Iterator[str]:
    """The output of a cut, in pieces."""
    if cut.form == "plain":
        yield from text.read(0, len(text))
        return
    parts = [(PREFIX, 0, cut.first), (SUFFIX, cut.second, len(text))]
    for marker, start, stop in [*(parts if cut.form == "psm" else parts[::-1]), (MIDDLE, cut.first, cut.second)]:
        yield marker
        yield from text.read(start, stop)


def restore(output: Frames, form: str) -> Iterator[str]:
    """The text that an output of the given form was made from, in pieces."""
    if form == "plain":
        yield from output.read(0, len(output))
        return
    places = list(output.markers())
    stops = [at for at, _ in places[1:]] + [len(output)]
    part = {marker: (at + len(marker), stop) for (at, marker), stop in zip(places, stops)}
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(*part[marker])


def digest(pieces: Iterable[str]) -> str:
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.encode("utf-8", "surrogateescape"))
    return total.hexdigest()


def frame_texts(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The documents with ``frames`` in place of ``text``; ``columns`` limits which others are kept."""
    def compute(piece: pa.RecordBatch) -> dict:
        packed = (Frames.pack([value.as_py().decode("utf-8", "surrogateescape")]) for value in piece.column("text"))
        return {"frames": pa.array([list(zip(f.stops, f.data)) for f in packed], ARROW_FRAMES)}

    kept = [c for c in (columns or docs.columns) if c.lower() != "text"]
    return map_texts(docs, compute, f"frames {STORED}", kept)


def rearrange(framed: DataFrame, seed: int = 1, outputs: bool = True) -> DataFrame:
    """Replace ``frames`` by those of the output, and add what is needed to check and undo the cut.

    New columns are ``n`` (code points of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), and digests of the output and of the text that is
    restored from it. An input column with one of these names is replaced. Without
    ``outputs`` the frames are left out.
    """
    results = ("n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
               + (f", frames {STORED}" if outputs else ""))
    fields = StructType.fromDDL(results)
    new = {*fields.names, "frames"}
    packed = framed.select(F.struct(*[F.col(f"`{c}`") for c in framed.columns if c.lower() not in new]).alias("row"),
                           F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "frames")

    def one(key: str, stored: list[dict]) -> tuple:
        text = Frames([f["stop"] for f in stored], [f["data"] for f in stored])
        cut = draw_cut(text, key, seed)
        output = Frames.pack(reorder(text, cut))
        sizes = (None, None) if cut.form == "plain" else (cut.first, cut.second - cut.first)
        return (len(text), cut.form, *sizes, digest(output.read(0, len(output))), digest(restore(output, cut.form)),
                *([list(zip(output.stops, output.data))] if outputs else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), ARROW_FRAMES]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                piece = batch.slice(at, ROWS)
                rows = [one(key.as_py(), stored.as_py()) for key, stored in zip(piece.column("key"), piece.column("frames"))]
                yield pa.RecordBatch.from_arrays([piece.column("row"), *map(pa.array, zip(*rows), types)], ["row", *fields.names])

    schema = StructType([packed.schema["row"], *fields.fields])
    return packed.mapInArrow(run, schema).select("row.*", *fields.names)


def plain_texts(framed: DataFrame) -> DataFrame:
    """Rows with ``text`` in place of ``frames``."""
    columns = [c for c in framed.columns if c not in ("frames", "text")]
    packed = framed.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "frames")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                piece = batch.slice(at, ROWS)
                stored = [Frames([f["stop"] for f in v], [f["data"] for f in v]) for v in piece.column("frames").to_pylist()]
                texts = ["".join(f.read(0, len(f))) for f in stored]
                yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return packed.mapInArrow(run, StructType([packed.schema["row"]]).add("text", "string")).select("row.*", "text")
