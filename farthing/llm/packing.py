"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most the sequence length. Pieces are dealt
at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence
with room for it. A tournament tree over the sequences' free room finds that
sequence in logarithmic time. Groups are large enough that the little room left
in each group's last sequences hardly counts.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farthing.llm.bpe import byte_symbols, merge_pairs, read_tokenizer
from farthing.llm.memo import Memo

#: Tokens in a sequence.
SEQUENCE_LENGTH = 2048
#: Documents in a packing group, on average.
GROUP_DOCUMENTS = 2000
#: Words whose ids a task remembers.
KNOWN_WORDS = 200_000

#: Symbols and digits, which are words of their own in texts without characters from ``_UNUSUAL``.
_SYMBOLS = re.compile(r"\d|(?:[^\w\s]|_)+")
#: Apostrophes (contractions), control characters, fractions and superscripts, and all beyond the Latin letters.
_UNUSUAL = re.compile("['\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe]|[^\x00-\u024f]")


class WordCoder:
    """Token ids of a text with a lower-casing vocabulary that marks the ends of words (a tokenizer's JSON text).

    The merges run in tiktoken, which knows tokens as bytes: a space behind a
    word, which no token of this vocabulary can hold, stands for its end mark.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        mark = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not mark or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing byte-pair tokenizer with word ends")
        made = [model["vocab"][a + b] for a, b in merge_pairs(model)]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids do not follow its merges")
        value = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {}
        for token, i in model["vocab"].items():
            ended = token.endswith(mark)
            ranks[bytes(value[c] for c in (token[:-len(mark)] if ended else token)) + b" " * ended] = i
        self.merges = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known = Memo(lambda word: array("I", self.merges.encode_ordinary(word + " ")).tobytes(), KNOWN_WORDS)

    def words(self, text: str) -> list[str]:
        """The vocabulary's words in a text: letters, single digits and runs of other symbols, in lower case."""
        if _UNUSUAL.search(text):
            text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
            return self.split.findall(text)
        return _SYMBOLS.sub(r" \g<0> ", text.lower()).split()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        parts = self.special_split.split(text) if "<|" in text else [text]
        return b"".join(array("I", [self.special[part]]).tobytes() if i % 2 else
                        b"".join(map(self.known.__getitem__, self.words(part))) for i, part in enumerate(parts))


@functools.lru_cache(maxsize=2)
def word_coder(tokenizer: str) -> WordCoder:
    """The coder of a tokenizer's JSON text, kept by a worker from one task to the next."""
    return WordCoder(tokenizer)


def token_pieces(text: Column, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> Column:
    """A text's tokens with ``end_id`` behind them, cut into pieces of ``length`` tokens and a rest.

    The column is an array of binaries, each with the piece's ids as
    little-endian unsigned 32-bit integers. A NULL or empty text has one piece
    that holds ``end_id`` alone.
    """
    end = array("I", [end_id]).tobytes()
    size = 4 * length

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = word_coder(tokenizer)
        for texts in batches:
            coded = (coder.encode(t.as_py() or "") + end for t in texts)
            yield pa.array([[c[i:i + size] for i in range(0, len(c), size)] for c in coded], pa.list_(pa.binary()))

    return pieces.asNondeterministic()(text)  # else Spark runs it twice, to skip texts without pieces first


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin number and offset within its bin for each length, packed longest first.

    ``room`` is the tournament tree: a leaf holds a bin's free room and each
    inner node the larger of its two children, so that going left whenever the
    left child has enough room leads to the first bin that fits. Lengths lie
    between 0 and ``capacity``; equal lengths keep their order.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, key: Sequence[str], length: str = "length",
         capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to rows that have a ``length`` of 1 to ``capacity``.

    Rows are dealt into ``groups`` by a hash of their ``key`` columns, which
    should tell most rows apart; the same rows always land in the same group,
    so a lost task is packed again in the same way. Offsets run from 0 without
    gaps. All other columns are kept; existing columns of the two names are
    replaced.
    """
    rows = pieces.drop("sequence_id", "offset", "_group")
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    schema = T.StructType([*rows.drop("_group").schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (*key, length)])
        bins, offsets = first_fit_decreasing(table[length].to_pylist(), capacity)
        ids = np.array(bins, dtype=np.int64) + (table["_group"][0].as_py() << 32)
        return (table.drop(["_group"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return rows.groupBy("_group").applyInArrow(packed, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = SEQUENCE_LENGTH,
                   columns: dict[str, Column] | None = None) -> DataFrame:
    """Pack the ``text`` of ``docs`` (with ``doc_id``) into sequences; one row per piece.

    Columns: doc_id, start (tokens of the document before the piece), length,
    doc_tokens, the given ``columns`` and sequence_id and offset. ``columns``
    are expressions over the piece's ids, ``ids`` (see ``token_pieces``); with
    ``{"ids": F.col("ids")}`` the ids themselves are packed. By default only the
    spans are, which keeps the shuffle small.
    """
    groups = max(1, ceil(docs.count() / GROUP_DOCUMENTS))
    cut = docs.select("doc_id", F.xxhash64("text").alias("_text"),
                      token_pieces(F.col("text"), tokenizer, end_id, capacity).alias("_pieces"))
    pieces = cut.select("doc_id", "_text", F.posexplode("_pieces").alias("_nth", "ids"),
                        ((F.size("_pieces") - 1) * capacity + F.octet_length(F.element_at("_pieces", -1)) / 4)
                        .cast("long").alias("doc_tokens"))
    spans = pieces.select("doc_id", (F.col("_nth").cast("long") * capacity).alias("start"),
                          (F.octet_length("ids") / 4).cast("long").alias("length"), "doc_tokens", "_text",
                          *[c.alias(name) for name, c in (columns or {}).items()])
    return pack(spans, groups, ["doc_id", "_text", "start"], capacity=capacity).drop("_text")


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs``, with a checksum of each piece's ids.

    ``tokenizer_path`` defaults to the word-level vocabulary in the folder that
    TOKENIZER_DIR names. One row per piece: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer, columns={"ids_crc32": F.crc32("ids")})
    return rows.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens (see ``packed_sequences``)."""
    return packed_sequences(spark.read.parquet(f"{source_dir}/documents.parquet"))
