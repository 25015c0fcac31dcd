"""Fingerprint links against a comparison of all pairs, on texts made up for the test."""

import re

import numpy as np
import xxhash

from landed_margin.llm.fingerprint_links import fingerprint_links, linked_documents


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints):
    """The smallest reachable key of every key, found by comparing all pairs."""
    component = {key: key for key in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if component[b] < component[a] and (x ^ y).bit_count() <= 2:
                    component[a], changed = component[b], True
    return component


def test_documents_match_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(5)
    vocabulary = [f"Wort{i}" if i % 3 else f"é{i}\x1c" for i in range(400)]
    texts = []
    for _ in range(12):
        base = list(random.choice(vocabulary, 150))
        for _ in range(5):
            texts.append("\t ".join(base))
            base[random.integers(150)] = "changed"
    texts += [None, "", " \n\x0b ", "one", "one two", "ONE two", "x " * 3000, texts[0].upper()]
    rows = [(i, text, None, 0) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[3], (None, "no number", None, 0)], "doc_id long, text string, bits string, value int")
    found = linked_documents(documents).toPandas().sort_values("doc_id")
    assert found["doc_id"].tolist() == sorted([*range(len(texts)), 3])
    fingerprints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    components = plain_components(fingerprints)
    for row in found.itertuples():
        assert (row.fingerprint, row.component_id) == (f"{fingerprints[row.doc_id]:016x}", components[row.doc_id])
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_every_pair_within_two_bits_is_linked(spark):
    random = np.random.default_rng(6)
    values = {int(random.integers(-(2**63), 2**63 - 1)) for _ in range(10)}
    for value in list(values):
        for _ in range(12):
            for bit in random.integers(0, 64, random.integers(1, 4)).tolist():
                value ^= (1 << bit) - (1 << 64) * (bit == 63)
            values.add(value)
    firsts = list(enumerate(sorted(values)))
    links = fingerprint_links(spark.createDataFrame(firsts, "doc_id long, bits long")).collect()
    fingerprints = {i: value % 2**64 for i, value in firsts}
    assert all((fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 for a, b in links)
    joined = {key: key for key in fingerprints}
    for _ in fingerprints:
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == plain_components(fingerprints)


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
