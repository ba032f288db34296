"""Finding known licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, titles, copyright
lines, names and spelling, none of which changes the licence. All of these are normalised
away, so that a copy and the known text have one digest and an equality join
finds it. Digests are taken of whole texts and of their single lines: the known
texts include both full licences and the one-line notices that refer to one.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.line_dedup import bind

#: One-line notices and the SPDX identifier of the licence they refer to.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This program is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
    "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}
#: Spellings that count as the same word, the second standing for both.
SPELLINGS = {
    "licence": "license",
    "favour": "favor",
    "honour": "honor",
    "organisation": "organization",
    "authoris": "authoriz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "merchantibility": "merchantability",
    "non infring": "noninfring",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "fulfilment": "fulfillment",
    "copyright owner": "copyright holder",
    "https": "http",
    "modify and or distribute": "modify and distribute",
    "gnu library general": "gnu lesser general",
    "gnu org philosophy why not lgpl": "gnu org licenses why not lgpl",
}
#: Titles that may stand above a licence text, in canonical form and without a leading "the".
TITLES = (
    "mit license", "mit license mit", "mit expat license", "expat license", "isc license", "isc license isc", "unlicense",
    "zlib license", "zlib libpng license", "0bsd license", "zero clause bsd", "zero clause bsd license", "bsd zero clause license",
    "bsd license", "bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause simplified license",
    "bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license",
    "bsd 3 clause new or revised license", "apache license version 2 0 january 2004",
    "apache license version 2 0 january 2004 http www apache org licenses", "mozilla public license version 2 0",
    "gnu general public license version 2 june 1991", "gnu general public license version 3 29 june 2007",
    "gnu lesser general public license version 2 1 february 1999", "gnu lesser general public license version 3 29 june 2007",
)
_TITLE = rf"^ ?(?:the )?(?:{'|'.join(sorted(TITLES, key=len, reverse=True))})(?: |$)"
#: Names, addresses and list numbers that differ between copies, in canonical form, and what stands for them.
_VARIANTS = {
    r"\b(?:[1-3]|[abc]|i{1,3}) (?=redistributions |neither the names? )": "",
    r"\bneither the names? of (?:[^ ]+ ){1,20}?nor the names? of (?:[^ ]+ ){0,3}?contributors ": "neither name nor contributors ",
    r"\bprovided by (?:[^ ]+ ){1,20}?and contributors as is ": "provided by contributors as is ",
    r"\bin no event shall (?:[^ ]+ ){1,20}?or contributors be liable ": "in no event shall contributors be liable ",
    r"\b(?:(?:59 temple place suite 330|51 franklin st(?:reet)? fifth floor) boston ma \d{5} \d{4}|675 mass ave cambridge ma 02139) (?:usa )?": "",
}
#: What follows this line in a licence tells how to apply it, and is often left out.
_END = "END OF TERMS AND CONDITIONS"
#: Marks of lines that name the holders of rights; such lines differ between copies.
_COPYRIGHT_MARKS = ("copyright", "(c)", "©", "all rights reserved")
#: Words that follow "copyright" in the sentences of licences, which may wrap there, and not in lines that name a holder.
_SENTENCE = (r"(?:notices?|holders?|owners?|ownership|laws?|licen[sc]es?|line|disclaimer|interests?|permission|statements?|treaty|treaties"
             r"|doctrines|patent|protection|and|or|on|in|to|as|for|of|is|are|if|also|like|those|the (?:software|library|program))\b")
_COPYRIGHT_LINE = (rf"(?m)^[^\p{{L}}\p{{N}}(©\n]*(?:copyright\b(?![^\p{{L}}\p{{N}}(©\[<{{\n]*(?:{_SENTENCE}|$))"
                   r"|\(c\)(?=[^\n]*(?:\d{4}|copyright))|©|all rights reserved)[^\n]*$")


def canonical(text: Column) -> Column:
    """A licence text without what may differ between copies: lower-case words with one space between them."""

    def words(lower: Column) -> Column:
        marked = F.contains(lower, F.lit(_COPYRIGHT_MARKS[0]))
        for mark in _COPYRIGHT_MARKS[1:]:
            marked = marked | F.contains(lower, F.lit(mark))
        return F.regexp_replace(F.when(marked, F.regexp_replace(lower, _COPYRIGHT_LINE, "")).otherwise(lower),
                                r"[^\p{L}\p{N}]+", " ")

    out = bind(F.lower(text), words)
    for spelling, standard in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(standard))
    out = F.regexp_replace(out, _TITLE, "")
    for variant, standard in _VARIANTS.items():
        out = F.regexp_replace(out, variant, standard)
    return F.trim(out)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text. It is never NULL, so that a join need not compute it once more to test for that."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


#: The start of a text, as far as needed to tell that it can't be a known one: up to three letters, or a copyright sign.
_HEAD = r"^[^\p{L}\p{N}(©]*(\([cC]\)|©|\(?[^\p{L}\p{N}(©]*[\p{L}\p{N}]{1,3})"


def head(text: Column) -> Column:
    """The first letters of a text's first word. No spelling in ``SPELLINGS`` changes them."""
    return F.regexp_replace(F.lower(F.regexp_extract(text, _HEAD, 1)), r"[^\p{L}\p{N}©]", "")


def licence_texts() -> dict[str, str]:
    """The full licence texts that come with the library, by SPDX identifier.

    A GNU licence's text doesn't tell whether later versions may be chosen, so it has the identifier of its version only.
    """
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("farthing.llm").joinpath("texts").iterdir()
            if f.name.endswith(".txt")}


def known_digests(spark: SparkSession, texts: Mapping[str, str] | None = None) -> DataFrame:
    """Digests of the known texts, given as ``text: licence`` (default: the library's licences and notices)."""
    known = texts
    if not known:
        full = {text: name for name, text in licence_texts().items()}
        terms = {text.partition(_END)[0]: name for text, name in full.items() if _END in text}
        known = {**full, **terms, **{text + _END: name for text, name in terms.items()}, **NOTICES}
    rows = spark.createDataFrame([(name, text) for text, name in known.items()], "licence string, known string")
    return rows.where(canonical(F.col("known")) != "").select(
        "licence", digest(F.col("known")).alias("digest"), head(canonical(F.col("known"))).alias("head")).distinct()


def may_be_known(text: Column, known: DataFrame) -> Column:
    """Whether a text starts like a known one, or with a title or copyright line, which may stand before any of them."""
    heads = {r["head"] for r in known.select("head").distinct().collect()} | {t.split()[0][:3] for t in TITLES}
    return head(text).isin(sorted(heads | {"the", "c", "©", "cop", "all"}))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licence texts in ``docs`` (doc_id, text).

    One row per find: doc_id, licence, and line, the number of the line from 1
    on, or 0 if the whole text is the licence. ``known`` (see ``known_digests``)
    holds one row per known text, a fixed and small table. Only parts that start
    like one of them are normalised, which passes over no match. A NULL or empty text has no finds.
    """
    lines = F.split("text", "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    parts = docs.select("doc_id", F.posexplode(units).alias("line", "_part"))
    return (parts.where(may_be_known(F.col("_part"), known)).select("doc_id", "line", digest(F.col("_part")).alias("digest"))
            .join(F.broadcast(known), "digest").select("doc_id", "licence", "line"))


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All licence texts and notices in the documents: doc_id, licence, line."""
    return find_licences(spark.read.parquet(f"{source_dir}/documents.parquet"), known_digests(spark))
