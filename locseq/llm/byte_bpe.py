"""Byte-level byte-pair encoding of texts and decoding of ids.

The vocabulary is a rank file: base64 token bytes and rank per line. Each byte stands for
one printable character in the ``tokenizers`` model, so that any text can be encoded.
Null and empty texts have no tokens. Bytes that are not valid UTF-8 read as U+FFFD.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from locseq.llm.words import map_texts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space outside ASCII: a split match may join it with spaces after it.
WIDE_SPACE = re.compile("[%s]" % "".join(map(chr, [
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])))
PIECE = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
CACHED_PIECES = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table, spare = {b: chr(b) for b in printable}, 256
    for b in range(256):
        if b not in table:
            table[b], spare = chr(spare), spare + 1
    return [table[b] for b in range(256)]


class ByteTokenizer:
    """Encoder and decoder of one vocabulary, with the ids of recent text pieces at hand.

    No match of the split pattern goes on from other characters into white space, so a
    text may be encoded in pieces that each end before white space.
    """

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        names = byte_characters()
        spell = lambda token: "".join(names[b] for b in token)
        merges = [(spell(t[:i]), spell(t[i:])) for t in sorted(ranks, key=ranks.get)
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.model = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [[t] if t.isascii() is False and WIDE_SPACE.search(t.decode("utf-8", "replace")) else PIECE.findall(t)
               for t in texts]
        new = list({p for pieces in cut for p in pieces if p not in self.known})
        found = self.model.encode_batch_fast([p.decode("utf-8", "replace") for p in new], add_special_tokens=False)
        self.known.update((p, np.array(e.ids, dtype="<u4").tobytes()) for p, e in zip(new, found))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype="<u4") for pieces in cut]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens; characters split over tokens are whole again."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def starts(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Character offset at which each token begins; a token inside a character has its offset."""
        sizes = np.array([len(self.tokens[i]) for i in ids.tolist()], dtype=np.int64)
        first = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
        return np.cumsum(first)[np.cumsum(sizes) - sizes] - 1 if len(ids) else sizes


@lru_cache(maxsize=2)
def tokenizer_of(rank_file: bytes) -> ByteTokenizer:
    """One tokenizer per Python worker and vocabulary."""
    return ByteTokenizer(rank_file)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, columns: list[str] | None = None, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``token_starts``, the character offset of each token.

    ``decode`` also adds ``decoded``, the text that the ids give.
    """
    def compute(piece: pa.RecordBatch) -> dict:
        tokenizer, texts = tokenizer_of(rank_file), piece.column("text").to_pylist()
        ids = tokenizer.encode(texts)
        found = {"token_ids": pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                 "token_starts": pa.array([tokenizer.starts(t, i).astype(np.int32) for t, i in zip(texts, ids)],
                                          pa.list_(pa.int32()))}
        if decode:
            found["decoded"] = pa.array([tokenizer.decode(i).decode("utf-8", "replace") for i in ids], pa.string())
        return found

    return map_texts(docs, compute, "token_ids array<int>, token_starts array<int>" + ", decoded string" * decode, columns)


def decode_ids(rows: DataFrame, rank_file: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give null."""
    @F.pandas_udf("string")
    def decoded(column):
        tokenizer = tokenizer_of(rank_file)
        return column.map(lambda x: None if x is None else tokenizer.decode(np.asarray(x)).decode("utf-8", "replace"))

    return rows.withColumn("decoded", decoded(F.col(ids)))


def digest_tokens(docs: DataFrame, rank_file: bytes, columns: list[str] | None = None) -> DataFrame:
    """Add the token count, the digest of the ids and the digest of the text they decode to.

    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    def compute(piece: pa.RecordBatch) -> dict:
        tokenizer = tokenizer_of(rank_file)
        ids = tokenizer.encode(piece.column("text").to_pylist())
        return {"n_tokens": np.array([len(i) for i in ids], dtype=np.int64),
                "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(tokenizer.decode(i)).hexdigest() for i in ids]}

    return map_texts(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)
