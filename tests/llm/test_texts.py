"""Operators that look at one text at a time, and mixing, on small made-up texts."""

from __future__ import annotations

import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import fingerprints, licenses, mixing, personal_data, quality, sampled_pieces, token_counts

#: NULL, empty, blank, repeated and very long texts, under clashing column names. All are made up.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "Hello  World! it's ▁ 漢字 😀 <|endoftext|>x", "b"), (5, "word " * 50_000, "b"),
    (5, "word " * 50_000, "b"), (None, "x" * 100_000, None), (7, "É́ ﬁ İstanbul ΣΑΣ a b\x1cc", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 1, 2) for r in ODD], "doc_id long, text string, source string, score int, size int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(spark, odd, small_dir):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = odd.select("doc_id", "text").union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    got = sorted(tuple(r)[1:3] for r in token_counts.token_counts(docs, tokenizer("word_bpe_49k.json")).collect())
    texts = [r["text"] or "" for r in docs.collect()]
    assert got == sorted((len(t.encode()), len(own.encode(t, add_special_tokens=False))) for t in texts)


def test_sampled_pieces_are_lossless_and_reproducible(spark, odd):
    path = tokenizer("piece_bpe_32k.model")
    first, again, other = (sorted(map(repr, sampled_pieces.sampled_pieces(docs, path, seed).collect()))
                           for docs, seed in ((odd, 0), (odd.repartition(5), 0), (odd, 1)))
    assert first == again != other
    decode = sampled_pieces.piece_decoder(spark, path)
    texts = [r[0] for r in sampled_pieces.sampled_pieces(odd, path).select(decode("pieces")).collect()]
    assert texts == [t for _, t, _ in ODD]


def test_pieces_of_the_documents_table_decode_to_its_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = {tuple(r) for r in docs.select("doc_id", F.sha2(F.col("text").cast("binary"), 256)).collect()}
    got = sampled_pieces.run_sampled_pieces(spark, small_dir).select("doc_id", "decoded_sha256").collect()
    assert {tuple(r) for r in got} == expected


def segmentations(lattice, text):
    """The probability of each segmentation of a short text with its leading space, from all of them."""
    weight = {lattice.texts[i].decode(): (i, float(w)) for i, w in zip(lattice.ids, lattice.weights)}
    found = [((), 1.0, " " + text)]
    while any(rest for *_, rest in found):
        found = [(ids + (weight[rest[:n]][0],), p * weight[rest[:n]][1], rest[n:]) if rest else (ids, p, rest)
                 for ids, p, rest in found for n in range(1, max(len(rest), 1) + 1) if not rest or rest[:n] in weight]
    total = sum(p for _, p, _ in found)
    return {ids: p / total for ids, p, _ in found}


@pytest.fixture(scope="module")
def lattice():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        return sampled_pieces.Lattice(f.read(), sharpness=0.3)


@pytest.mark.parametrize("text", ["   if", "the", "a  b"])
@pytest.mark.parametrize("longest", [48, 1])
def test_pieces_are_drawn_by_the_probability_of_their_segmentation(lattice, monkeypatch, text, longest):
    monkeypatch.setattr(sampled_pieces, "LONGEST_WORD", longest)  # 1: every word is handled as a long one
    monkeypatch.setattr(sampled_pieces, "WIDTHS", [w for w in sampled_pieces.WIDTHS if w <= longest])
    monkeypatch.setattr(sampled_pieces, "BLOCK", 1 << 16 if longest > 1 else 3)
    n = 4000
    ids, sizes = lattice.sample([text] * n, np.arange(n, dtype=np.uint64))
    drawn = Counter(tuple(part.tolist()) for part in np.split(ids, np.cumsum(sizes)[:-1]))
    expected = segmentations(lattice, text)
    assert set(drawn) <= set(expected)
    assert all(abs(drawn[s] / n - p) < 0.04 for s, p in expected.items())


def test_pieces_join_spaces_and_reach_across_any_place_of_a_long_word(lattice):
    ids, sizes = lattice.sample(["x" + " " * 40 + "y", "=" * 300, "漢字" * 100], np.arange(3, dtype=np.uint64))
    parts = [[lattice.texts[i].decode(errors="replace") for i in part] for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert any(len(p) > 1 and not p.strip() for p in parts[0])
    reached = set()
    for key in range(40):
        ends = np.cumsum([len(lattice.texts[i]) for i in lattice.sample(["=" * 300], np.array([key], dtype=np.uint64))[0]])
        reached.add(48 in ends)
    assert False in reached


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
#: Invented addresses and numbers.
PRIVATE = [
    "Write to a.b+c@mail.example.com, or a@b@c.de-f_g@h.ij.", "host 10.0.0.255 and 1.2.3.256 1.2.3.4.5.6.7.8", "4111 1111-1111 1111 x 4111111111111112",
    "call +1 (499) 555-0100. or +12-3", "+44 20 7946 0958 4111111111111111", "", "é😀 x@y.z 0001.02.3.4"]


def expected_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_personal_data(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*PRIVATE, None])], "doc_id long, text string")
    rows = personal_data.personal_data(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, PRIVATE + [""]):
        base = expected_spans(text)
        assert set(base) <= set(row["spans"].split(",") if row["spans"] else [])
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in base) for k in PATTERNS]
        assert row["base_sha256"] == spark.range(1).select(F.sha2(F.lit(",".join(base)).cast("binary"), 256)).first()[0]
    clean = personal_data.redactor(personal_data.SpanField())
    assert docs.where("doc_id = 3").select(clean("text")).first()[0] == "call [PHONE]. or +12-3"


def test_quality_on_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.quality_scores(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_texts(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.quality_scores(odd, none).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 0), (5, 1), (5, 0), (7, 1)], "doc_id long, quality int")
    assert all(0 <= r["score"] <= 1 for r in quality.quality_scores(odd, labels).collect())
    assert quality.good_documents(odd, labels).columns == odd.columns


def test_fingerprints(spark, odd):
    rows = fingerprints.edited_fingerprints(odd).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(ODD) and by_id[1]["fingerprint"] == by_id[2]["fingerprint"]
    docs = spark.createDataFrame([(3, "abcdef"), (1, "vwxyz"), (2, "é")], "doc_id long, text string")
    digest = lambda t: spark.range(1).select(F.sha2(F.lit(t).cast("binary"), 256)).first()[0]
    got = {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in fingerprints.edited_fingerprints(docs).collect()}
    assert got == {1: (5, digest("vwxé")), 2: (1, digest("é")), 3: (6, digest("abcvwx"))}


def test_license_lines(spark):
    text = "Some prose here.\nReleased under the  MIT license\nLicensed under CC BY-NC 4.0.\nthe MIT license\n"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in licenses.license_lines(docs).orderBy("line_no").collect()] == [
        (1, 2, "MIT", 1.0), (1, 3, "CC-BY-NC-4.0", 1.0)]


def test_license_notices_across_lines_and_inside_paragraphs(spark):
    mit = licenses.MIT_GRANT + licenses.MIT_REST
    texts = [
        "A library.\n\n" + textwrap.fill(mit, 72) + "\nThe end.", "Read this first. " + mit + " Then go on.",
        "We wrote it in May. Licensed under CC BY 4.0. Write to us.", "It is released\nunder the MIT\nLicense. Licensed under CC BY-SA\n4.0.",
        "/*\n" + textwrap.fill(licenses.BSD + licenses.BSD_NAMES + licenses.AS_IS, 60, initial_indent=" * ", subsequent_indent=" * "),
        "Licensed under the Apache License, Version 1.1.", "The software is under the table, and the license is of the copyright holder.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r) for r in licenses.license_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got == [(0, 3, "MIT", 1.0), (1, 1, "MIT", 1.0), (2, 1, "CC-BY-4.0", 1.0), (3, 1, "MIT", 1.0), (3, 3, "CC-BY-SA-4.0", 1.0),
                   (4, 2, "BSD-3-Clause", 1.0), (5, 1, "Apache-1.1", 1.0)]


def test_source_mix(spark, odd, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = mixing.source_mix(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1
    assert mixing.source_mix(odd).count() == len(ODD) and mixing.mixed(odd).columns == odd.columns


def test_repeated_documents_are_spread_over_the_mix(spark):
    docs = spark.createDataFrame([(i, "a" if i < 10 else "b", "one two") for i in range(40)], "doc_id long, source string, text string")
    order = [r["source"] for r in mixing.mixed(docs).collect()]
    assert [order[i : i + 15].count("a") for i in range(0, 60, 15)] == [5, 5, 5, 5]


def test_targets_that_reach_their_limit_are_shared_again():
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])


def test_empty_tables(spark, odd):
    none = odd.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        token_counts.token_counts(none, tokenizer("word_bpe_49k.json")), personal_data.personal_data(none),
        sampled_pieces.sampled_pieces(none, tokenizer("piece_bpe_32k.model")), quality.quality_scores(none, labels),
        fingerprints.edited_fingerprints(none), licenses.license_lines(none), mixing.source_mix(none), mixing.mixed(none),
    ):
        assert result.count() == 0
