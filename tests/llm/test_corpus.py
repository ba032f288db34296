"""The corpus operators against brute force, exact round trips and held-out rows, on small made-up documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farthing.llm import bpe, fingerprints, language, licenses, line_dedup, packing, pseudonyms, quality, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "…", "x " * 30_000, "same text here", "same text here", "Zoë's café 😀\x1c½"]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a row without id, and extra columns named like results."""
    docs = documents(spark, ODD_TEXTS).unionByName(documents(spark, ["same text here"], 7))
    docs = docs.unionByName(spark.createDataFrame([(None, "no id at all", None, None, None)], DOCS))
    return docs.withColumns({"fingerprint": F.lit("x"), "length": F.lit("y"), "n_removed_lines": F.lit("z"), "score": F.lit("s")})


def tokenizer(name):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.read_tokenizer(path), tokenizers.Tokenizer.from_file(path)


def random_texts(n, seed=3):
    rng = random.Random(seed)
    kinds = ["ab \n'stlRe1!", "the ing ation er", "=-  0", "é ß ñ ’“ 中文 😀 \t "]
    return ["".join(rng.choice(kinds[i % 4]) for _ in range(rng.randrange(90))) for i in range(n)]


def test_byte_level_coder_equals_the_tokenizers_library():
    text, theirs = tokenizer("byte_bpe_50k.json")
    ours = bpe.ByteLevelCoder(text)
    for t in [*random_texts(400), "a" * 5000, "=" * 3000, "th" * 2000, "x<|endoftext|> y", " " * 700 + "z", *filter(None, ODD_TEXTS)]:
        ids = b"".join(ours.encode(t))
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(t, add_special_tokens=False).ids
        assert "".join(ours.decode(ids)) == t


def test_blocks_join_to_the_text():
    for t in ("word " * 500, "x" * 900, "a  \n b " * 200):
        assert "".join(bpe.blocks(t, 64)) == t


def test_word_coder_equals_the_tokenizers_library():
    text, theirs = tokenizer("word_bpe_49k.json")
    ours = packing.WordCoder(text)
    for t in [*random_texts(400), "It's <|endoftext|> DON'T_stop 3½", *filter(None, ODD_TEXTS)]:
        assert np.frombuffer(ours.encode(t), "<u4").tolist() == theirs.encode(t, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(5)
    for n in (0, 1, 2, 50, 333):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        room: list[int] = []
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
            if at == len(room):
                room.append(100)
            assert (bins[i], offsets[i]) == (at, 100 - room[at])
            room[at] -= lengths[i]


def test_packing_keeps_every_token_once(spark, odd):
    text, theirs = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(odd, text, capacity=512, columns={"ids": F.col("ids")}).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    long = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == 6), key=lambda r: r["start"]))
    assert np.frombuffer(long, "<u4").tolist() == theirs.encode(ODD_TEXTS[6], add_special_tokens=False).ids + [1]
    assert sum(r["length"] for r in rows if r["doc_id"] == 0) == 1
    assert packing.pack_documents(odd.limit(0), text).count() == 0


def test_simhash_groups_equal_brute_force(spark, odd, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 64)  # several shards
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(300):  # chains of neighbours
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    points = np.unique(np.array(values, np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in points.view(np.int64)], "fingerprint long")
    found = {r["member"]: r["root"] for r in simhash.connected(simhash.near_links(frame)).collect()}
    groups = simhash.Groups(len(points))
    groups.link(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3))
    expected = {frozenset(np.flatnonzero(groups.root == g)) for g in np.unique(groups.root)}
    index = {int(v): i for i, v in enumerate(points.view(np.int64))}
    mine: dict[int, set] = {}
    for v, i in index.items():
        mine.setdefault(found.get(v, v), set()).add(i)
    assert {frozenset(g) for g in mine.values()} == expected

    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    assert {r["component_id"] for r in rows if r["doc_id"] in (7, 8)} == {7}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(5, a), (5, b), (5, b), (6, b), (None, a), (None, c), (None, c), (None, d), (7, d)]
    kept = simhash.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, a), (5, b), (None, c), (7, d)])


def test_later_occurrences_of_three_lines_go(spark, odd):
    passage = "first shared line\nsecond shared line\nthird shared line\nfourth shared line"
    docs = documents(spark, [f"a\n{passage}\nb", f"c\nd\n{passage}\ne", passage, "hello\nfirst shared line\nbye", "\n\n\n\n"])
    new = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [new[i]["text"] for i in range(5)] == [f"a\n{passage}\nb", "c\nd\ne", "", "hello\nfirst shared line\nbye", "\n\n\n\n"]
    assert [new[i]["n_removed_lines"] for i in range(5)] == [0, 4, 4, 0, 0]
    left = line_dedup.drop_repeated_lines(odd)
    expected = Counter((r["doc_id"], "" if r["doc_id"] == 8 else r["text"]) for r in odd.collect())  # 8 is a copy of 7
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == expected
    assert line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0


def test_first_occurrences_stay_whole(spark):
    texts = ["}\n}\n}\n}\n}\nend", "A\nB\nA\nB\nA\nB\nA\nB", "x\ny\nz\nx\ny\nz\nlast", "p\n}\n}\n}\nq"]
    new = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [new[i] for i in range(4)] == ["}\n}\n}\nend", "A\nB\nA\nB", "x\ny\nz\nlast", "p\nq"]


def test_extra_columns_keep_their_values(spark):
    names = ["_id", "_text", "_unnamed", "_doc", "_row", "row", "doc", "fingerprint", "_gone", "a.b"]  # names that steps could use
    docs = documents(spark, ["one two\nthree\nfour", "five", "one two\nthree\nfour"]).withColumns({n: F.lit(n) for n in names if n != "a.b"})
    docs = docs.withColumn("a.b", F.lit("a.b"))
    for kept, n in ((simhash.first_of_groups(docs), 2), (line_dedup.drop_repeated_lines(docs).drop("n_removed_lines"), 3)):
        assert kept.dtypes == docs.dtypes
        assert [tuple(r)[5:] for r in kept.collect()] == [tuple(names)] * n


def test_copies_of_short_texts_go(spark):
    texts = ["one line", "two\nlines", "one line", "two\nlines  ", "one line\nand more", "one line\nin\na longer\ntext"]
    new = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [new[i]["text"] for i in range(6)] == ["one line", "two\nlines", "", "", *texts[4:]]
    assert [new[i]["n_removed_lines"] for i in range(6)] == [0, 0, 1, 2, 0, 0]


def test_blank_lines_are_no_part_of_windows(spark):
    texts = ["One.\n\nIntroduction\n\nTwo.", "Three.\n\nIntroduction\n\nFour.", "\n\nA\n \nB\n\n\nC\n\nD", "E\n\nA\nB\nC\n\nF", "\nA\n\nB\nC\n"]
    new = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [new[i]["text"] for i in range(5)] == [*texts[:3], "E\n\nF", ""]
    assert [new[i]["n_removed_lines"] for i in range(5)] == [0, 0, 0, 4, 6]


def test_fingerprints_estimate_similarity(spark, odd):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    texts = [" ".join(words), " ".join(words[:700] + [f"v{i}" for i in range(200)]), " ".join(words), "other words " * 5, "one", "one"]
    p = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert p[0] == p[2] and p[4] == p[5] and all(len(x) == 256 for x in p)
    pairs = spark.createDataFrame([(p[0], p[1]), (p[0], p[2]), (p[0], p[3])], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(near[0] - 696 / 1096) < 0.12 and near[1] == 1 and near[2] < 0.1
    assert odd.select(fingerprints.fingerprint(F.col("text")).alias("f")).where("length(f) = 256").count() == odd.count()


def test_next_row_by_descending_key(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_DOCUMENTS", 7)
    ids = random.Random(2).sample(range(10**9), 40) + list(range(60))
    ids += [2**63 - 1, 2**63 - 2, -2**63, 5 - 2**63]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    rows = {r["doc_id"]: r["after"] for r in fingerprints.with_next(docs, {"text": "after"}).collect()}
    order = sorted(ids, reverse=True)
    assert rows == {i: str(order[(k + 1) % len(order)]) for k, i in enumerate(order)}
    assert fingerprints.with_next(docs.limit(0), {"text": "after"}).count() == 0


def test_licence_copies_are_found(spark, odd):
    mit = licenses.licence_texts()["MIT"]
    texts = [mit, f"Copyright (c) 2020 Someone\nAll rights reserved.\n\n{mit.upper()}", f"{mit} And more.",
             "Some words.\n  released under the MIT licence\nbye"]
    found = licenses.find_licences(documents(spark, texts), licenses.known_digests(spark)).collect()
    assert sorted(tuple(r) for r in found) == [(0, "MIT", 0), (1, "MIT", 0), (3, "MIT", 2)]
    assert licenses.find_licences(odd, licenses.known_digests(spark)).count() == 0


def test_licences_are_found_as_published(spark):
    texts = licenses.licence_texts()
    holder = "Copyright (c) 2020, Some One\nAll rights reserved.\n\n"  # an invented holder
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some One nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    apache = texts["Apache-2.0"]
    published = {
        "MIT": [f"MIT License\n\n{holder}{texts['MIT']}", f"The MIT License (MIT)\n\n{holder}{texts['MIT']}"],
        "BSD-2-Clause": [f"BSD 2-Clause License\n\n{holder}{texts['BSD-2-Clause']}"],
        "BSD-3-Clause": [f"BSD 3-Clause License\n\n{holder}{bsd}"],
        "Zlib": [f"zlib License\n\n{holder}{texts['Zlib']}"],
        "Apache-2.0": [apache, apache[:apache.index("APPENDIX")], apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")],
        **{name: [texts[name]] for name in ("MPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "CC0-1.0")},
    }
    expected = [name for name, copies in published.items() for _ in copies]
    docs = documents(spark, [c for copies in published.values() for c in copies])
    found = licenses.find_licences(docs, licenses.known_digests(spark)).where("line = 0").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == list(enumerate(expected))


def test_licences_may_wrap_at_copyright(spark):
    isc = licenses.licence_texts()["ISC"]
    wrapped = isc.replace("above copyright notice", "above\ncopyright notice")
    holders = ["Copyright (c) 2020 Some One", "Copyright 2020 Some One", "Copyright The Some Authors", "(c) Some One, 2020", "© Some One"]  # invented
    docs = documents(spark, [wrapped, *(f"ISC License\n\n{h}\n\n{wrapped}" for h in holders), isc.replace("above copyright", "above\ncopyright\n")])
    found = licenses.find_licences(docs, licenses.known_digests(spark)).where("line = 0").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, "ISC") for i in range(7)]


def test_quality_measures_equal_brute_force(spark, odd):
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "Cé\n", "# ", "\n", " "]) for _ in range(rng.randrange(40)))
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.measure(text)[:5:4] == (len(words), len(repeated))
        assert quality.measure(text)[1] == sum(map(len, words))
    ledger = quality.rule_ledger(odd)
    assert ledger.count() == odd.count()
    effect = {r["rule"]: r for r in quality.ablation(ledger, quality.BASE).collect()}
    assert effect["few_words"]["n_rejected"] == len(ODD_TEXTS) + 1  # all but the long text


def test_pseudonyms_keep_format_and_links():
    p = pseudonyms.Pseudonymizer(b"test key")
    for size in (1, 2, 7, 100, 73049):
        assert size > 1000 or sorted(pseudonyms.permuted(i, size, b"k", "t") for i in range(size)) == list(range(size))
    text = ("Card 4111 1111 1111 1111, born 1980-02-29 or 29.02.1980, call +1 (212) 555-0123 190, IBAN GB82 WEST 1234 5698 7654 32, "
            "ssn 123-45-6789, host 10.1.2.3, mail jo.doe1@example.com")  # invented values
    new, n = p.text(text)
    assert n == 8 and len(new) - len(text) in range(-3, 9) and p.text(text) == (new, n)
    for value in ("4111 1111", "1980", "555-0123", "WEST", "123-45", "10.1.2.3", "jo.doe1"):
        assert value not in new
    card = new[5:24].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    clean = "Card 4111 1111 1111 1112, 2023-02-30, version 3.0, 999.1.1.1, room 12345."
    assert p.text(clean) == (clean, 0)


def test_notations_of_one_value_stay_linked_and_dates_distinct():
    p = pseudonyms.Pseudonymizer(b"test key")
    digits = lambda t: re.sub(r"\D", "", p.text(t)[0])
    assert digits("+33 6 12 34 56 78") == digits("+33612345678")[:11] and digits("+33612345678").startswith("33")
    assert digits("+1-212-555-0123") == "1" + digits("212-555-0123") == digits("+1 (212) 555-0123")  # invented numbers
    texts = [f"{a:02d}/{b:02d}/{year}" for year in range(1990, 1996) for a in range(1, 32) for b in range(1, 32)]
    new = [p.text(t)[0] for t in texts]
    changed = [n for t, n in zip(texts, new) if n != t]
    assert len(set(changed)) == len(changed) > 3000
    assert p.text("1988-03-15")[0].split("-")[::-1] == p.text("15.03.1988")[0].split(".")
    assert "jö" not in p.text("jörg.x@example.com")[0] and p.text("version v10.0.0.1") == ("version v10.0.0.1", 0)


def test_transducer_keeps_a_bounded_buffer(monkeypatch):
    """Long words of every kind leave only a few lookaheads of open cuts."""
    coder, widest = bpe.ByteLevelCoder(tokenizer("byte_bpe_50k.json")[0]), []
    settled = coder.merges._settled
    monkeypatch.setattr(coder.merges, "_settled", lambda starts: widest.append(len(starts)) or settled(starts))
    for word in ("a", "=", "-=", "th", "ing", "0", "abc", "é", "中", "_", "*-", " "):
        for _ in coder.encode(word * 20_000):
            pass
    assert widest and max(widest) <= 6 * coder.merges.lookahead


def test_pseudonyms_of_ordinary_phone_numbers_and_ibans():
    p = pseudonyms.Pseudonymizer(b"test key")
    values = ["+33 6 12 34 56 78", "+33612345678", "+45 1 2 3 4 5 6 7 8", "+49 (30) 1234", "+4930123456", "+44 20 7946 0958",
              "AT61 1904 3002 3457 3201", "AT611904300234573201", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]  # invented or from manuals
    for value in values:
        for before, after in (("", ""), ("call ", " BIC"), ("(", ") 2 times"), ("", " 2 times"), ("", ", IBAN")):
            if value.startswith("+45 1") and after == " 2 times":
                continue  # nothing tells where such a number ends
            new, n = p.text(before + value + after)
            assert n == 1 and new.startswith(before) and new.endswith(after) and len(new) == len(before + value + after), new
            assert new[len(before):len(new) - len(after)] == p.text(value)[0] != value
    both = "AT61 1904 3002 3457 3201 NO93 8601 1117 947"
    assert p.text(both) == (" ".join(p.text(v)[0] for v in (both[:24], both[25:])), 2)


def test_language_of_held_out_documents(spark, odd):
    words = {"xx": ["alpha", "alphine", "gorma", "tal"], "yy": ["brumo", "brusk", "zelek", "ov"]}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(20)), lang) for i in range(60) for lang in words]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    scorer = language.LanguageScorer(model)
    assert scorer.text("gorma tal alphines")[0] == "xx" and scorer.text("Bruskek OV")[0] == "yy"
    assert [scorer.text(t)[0] for t in ("²", "½ Ⅳ", "3", "_")] == ["und"] * 4
    found = odd.select("text", language.identify(F.col("text"), model).alias("f")).select("text", "f.*").collect()
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) and 0 <= r["score"] <= 1
    assert language.fit_language_model(odd).languages == ()


def test_toxicity_learns_a_pair(spark, odd):
    """Either word alone is harmless, both together are not (invented words)."""
    rng = random.Random(1)
    rows = []
    for i in range(800):
        text = [f"w{rng.randrange(40)}" for _ in range(8)]
        text += ["glorp"] * (i % 4 in (1, 3)) + ["snarvel"] * (i % 4 in (2, 3))
        rows.append((i, " ".join(text), int(i % 4 == 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = table.where("doc_id >= 600").select("toxic", (toxicity.toxicity(F.col("text"), model) >= 0.3).cast("int").alias("p"))
    assert scores.where("toxic = p").count() >= 190
    assert odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == odd.count()
    assert not toxicity.fit_toxicity(odd, table.limit(0)).features


def test_pipeline_stages_keep_the_columns(spark, odd):
    import corpus_pipeline

    docs = documents(spark, [*ODD_TEXTS, "write to jo@example.com now"]).cache()  # an invented address
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes, name
        docs = kept.checkpoint()
    texts = [r["text"] for r in docs.collect()]
    assert texts.count("same text here") == 1 and not any("jo@" in t for t in texts) and len(texts) == 6
    assert corpus_pipeline.packed(spark, docs, "").count() >= 6
