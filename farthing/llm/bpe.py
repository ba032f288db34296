"""Encoding texts as token ids and decoding ids as text, with public byte-pair vocabularies.

Texts are read piece by piece: a piece ends where white space follows other
text, and no token spans such a place. The ids of a piece come from the merge
transducer (``farthing.llm.merges``). Decoding feeds the tokens' bytes to an
incremental UTF-8 decoder, so a character whose bytes lie in two tokens comes
out once it is complete.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.memo import Memo
from farthing.llm.merges import MergeTransducer

#: How the byte-level vocabulary's merges see a text: contractions, words, numbers, other symbols and white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are read at a time.
BLOCK_CHARS = 1 << 18
#: Pieces of text whose ids a task remembers.
KNOWN_PIECES = 150_000

_PLAIN_PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_pairs(model: dict) -> list[tuple[str, str]]:
    """The merges of a tokenizer file's model; files hold them as pairs or as texts with one space."""
    return [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file. It travels to the tasks inside the operator."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class ByteLevelCoder:
    """Encodes and decodes texts with a byte-level byte-pair vocabulary (a tokenizer's JSON text)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("not a plain byte-level byte-pair tokenizer")
        symbols = byte_symbols()
        # the merges see each byte as the Latin-1 character of its value, so that words need no translation
        plain = {ord(s): chr(b) for b, s in enumerate(symbols)}
        self.merges = MergeTransducer([(a.translate(plain), b.translate(plain)) for a, b in merge_pairs(model)],
                                      {token.translate(plain): i for token, i in model["vocab"].items()})
        self.split = regex.compile(BYTE_LEVEL_SPLIT)
        value = {s: b for b, s in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in model["vocab"].items():
            self.token_bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = Memo(self._word, KNOWN_PIECES)
        self.pieces = Memo(self._piece, KNOWN_PIECES)

    def _word(self, word: str) -> bytes:
        ids = self.merges.ids(word if word.isascii() else word.encode().decode("latin-1"))
        return array("I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():  # a plain word, as most pieces are
            return self.words[piece]
        return b"".join(map(self.words.__getitem__, self.split.findall(piece)))

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of ``text`` as little-endian 32-bit integers, in blocks.

        The strings of the vocabulary's special tokens become those tokens.
        """
        parts = self.special_split.split(text) if self.special_split else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield array("I", [self.special[part]]).tobytes()
                continue
            for block in blocks(part):
                if _OTHER_SPACE.search(block):  # rare white space: let the full pattern find the borders
                    yield b"".join(map(self.words.__getitem__, self.split.findall(block)))
                else:
                    yield b"".join(map(self.pieces.__getitem__, _PLAIN_PIECES.findall(block)))

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of ``ids``, in blocks; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        values = np.frombuffer(ids, dtype="<u4")
        token = self.token_bytes.__getitem__
        for i in range(0, len(values), BLOCK_CHARS):
            yield decoder.decode(b"".join(map(token, values[i:i + BLOCK_CHARS].tolist())))
        yield decoder.decode(b"", final=True)


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in blocks of about ``size`` characters that end between a word and a space."""
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


@functools.lru_cache(maxsize=2)
def byte_level_coder(tokenizer: str) -> ByteLevelCoder:
    """The coder of a tokenizer's JSON text, kept by a worker from one task to the next."""
    return ByteLevelCoder(tokenizer)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column, as binary of little-endian unsigned 32-bit integers.

    A NULL text has no ids (empty binary). ``tokenizer`` is the JSON text of a
    byte-level byte-pair tokenizer.
    """

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_level_coder(tokenizer)
        for texts in batches:
            yield pa.array([b"".join(coder.encode(t.as_py() or "")) for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of ids in the form of ``encode``; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_level_coder(tokenizer)
        for values in batches:
            yield pa.array(["".join(coder.decode(v.as_py() or b"")) for v in values], pa.string())

    return text(ids)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """Struct of ``ids`` and ``decoded``: ``encode`` and ``decode`` in one go, with one set of tables per task."""

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = byte_level_coder(tokenizer)
        for texts in batches:
            ids = pa.array((b"".join(coder.encode(t.as_py() or "")) for t in texts), pa.binary())
            decoded = pa.array(("".join(coder.decode(i.as_py())) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return both.asNondeterministic()(text)  # else the optimizer may run it once for each field


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of its ids and decoded text.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the folder that
    TOKENIZER_DIR names. One row per row of ``documents``.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer).alias("c"))
    return coded.select(
        "doc_id",
        (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )
