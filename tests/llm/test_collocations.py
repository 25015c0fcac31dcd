"""Collocations against a plain count with Python's integers, on texts made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np

from landed_margin.llm.collocations import collocations, frequent_phrases


def plain_collocations(rows, least, share, top, longest=3):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        scored = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [f for other, f in count.items() if len(other) > len(phrase) and f >= least and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * f >= share * a for f in longer):
                continue
            parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_matches_a_plain_count(spark):
    random = np.random.default_rng(8)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "ß\x1c", " ", "a-b", "x y"]
    glue = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "!"]
    texts = []
    for _ in range(60):
        words = random.choice(vocabulary, 40, p=random.dirichlet(np.ones(len(vocabulary))))
        texts.append("".join(word + random.choice(glue) for word in words) + "new york city")
    texts += [None, "", " . ", "once only here", "y " * 5000]
    langs = ["en", "de", None, "und", ""]
    rows = [(text, langs[i % 5]) for i, text in enumerate(texts)] + [(texts[0], "en")] * 3
    documents = spark.createDataFrame([(text, lang, "x", 1) for text, lang in rows], "text string, lang string, phrase string, count int")
    for least, share, top in [(10, 50, 2000), (3, 80, 15)]:
        found = sorted(tuple(row) for row in collocations(documents.repartition(3), least=least, share=share, top=top).collect())
        assert found == plain_collocations(rows, least, share, top)


def test_slices_lose_no_phrase(spark):
    text = " ".join(np.random.default_rng(9).choice(["a", "b", "c", "d."], 999))
    documents = spark.createDataFrame([(text, "en"), (text[::-1], "en")], "text string, lang string")
    whole, sliced = (sorted(map(tuple, frequent_phrases(documents, 4, 1, size).collect())) for size in (10**6, 7))
    assert whole == sliced


def test_products_beyond_64_bits(spark):
    documents = spark.createDataFrame([("p q " * 3_100_000, "en")], "text string, lang string").selectExpr("text", "lang", "explode(sequence(1, 2)) n")
    first = collocations(documents, longest=2).first()
    assert (first["phrase"], first["a"], first["score"]) == ("p q", 6_200_000, 1_000_000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
