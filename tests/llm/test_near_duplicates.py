"""Near-duplicate classes against comparing all texts in pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from landed_margin.llm import near_duplicates

SCHEMA = "doc_id long, text string"


def variants(seed: int) -> list[str]:
    """Texts made up for the test: two related originals, with words replaced, removed from an end, or replaced alike in several texts."""
    rng = np.random.default_rng(seed)
    first = [f"w{x}" for x in rng.integers(0, 5000, 120)]
    second = first[:60] + [f"v{x}" for x in rng.integers(0, 5000, 12)] + first[72:]
    texts = []
    for number in range(240):
        words = list(first if number % 3 else second)
        for _ in range(rng.integers(0, 7)):
            place = int(rng.integers(0, len(words)))
            words[place] = f"x{place % 7}" if number % 2 else f"y{number}"
        texts.append(" ".join(words[: len(words) - int(rng.integers(0, 30)) * (number % 5 == 0)]))
    return texts


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def similar_pairs(sets: list[set]) -> list[tuple[int, int]]:
    return [(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]


def test_all_similar_texts_of_a_large_group_share_a_class(spark):
    texts = variants(3)
    parent = list(range(len(texts)))
    for a, b in similar_pairs([shingles(text) for text in texts]):
        low, high = sorted((parent[a], parent[b]))
        parent = [low if root == high else root for root in parent]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert {row.doc_id: row.class_id for row in found.collect()} == dict(enumerate(parent))
    assert len(set(parent)) > 5


def test_no_similar_pair_of_a_hub_is_lost(spark):
    sets = [shingles(text) for text in variants(4)]
    number = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    for hub in (1, 5, 30):
        rows = [(hub, i, i, len(s), len(s & sets[hub]), [number[x] for x in s - sets[hub]]) for i, s in enumerate(sets)]
        groups = spark.createDataFrame(rows, "hub long, doc_id long, component long, size long, inside long, outside array<long>")
        pairs = {(r.hub, r.doc_id) for r in near_duplicates.pairs_to_compare(groups, 0.8).collect()}
        alone = {i for i, s in enumerate(sets) if len(s & sets[hub]) < 0.8 * len(s | sets[hub])}
        assert {pair for pair in similar_pairs(sets) if alone & set(pair)} <= pairs


def test_a_task_holds_few_texts_at_once():
    texts = [" ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, 6000)) for seed in range(600)]
    batch = pa.record_batch({"doc_id": pa.array(range(600)), "copy": pa.array([b"x"] * 600), "text": pa.array(texts)})
    del texts
    for step in (near_duplicates._sketches, near_duplicates._shingle_sets):
        tracemalloc.start()
        held = next(step(iter([batch]))).nbytes
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert held and peak < 45e6
