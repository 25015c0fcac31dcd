"""Near-repeats of lines against a plain comparison of all pairs, on made-up lines."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from landed_margin.llm import line_dedup
from landed_margin.llm.shared import among, key_filter


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_lines() -> list[str]:
    """Copies of one line in which some words are replaced, and others with a few typed characters changed."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("etaoinshrdlubcmwyéж", k=draw.randint(3, 9)))
    base, lines = [word() for _ in range(30)], []
    for _ in range(40):
        words = list(base)
        for place in draw.sample(range(30), draw.randint(1, 3)):
            words[place] = word()
        lines.append(" ".join(words))
    for line in lines[:20]:
        for _ in range(draw.randint(1, 6)):
            place = draw.randrange(len(line))
            line = line[:place] + draw.choice(["", "x", "é", line[place] + "e"]) + line[place + 1 :]
        lines.append(line)
    return list(dict.fromkeys(lines))


def test_only_lines_with_like_letters_are_compared_and_no_repeat_is_lost(spark):
    lines = made_up_lines()
    alike = [(i, j) for j in range(len(lines)) for i in range(j) if abs(len(lines[i]) - len(lines[j])) <= 5]
    near = {(i, j) for i, j in alike if distance(lines[i], lines[j]) <= 5}
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = rows.withColumns({"length": F.length("line"), "letters": line_dedup.letter_counts("line")})
    pairs = {(min(r["a"], r["b"]), max(r["a"], r["b"])) for r in line_dedup.pairs_to_compare(rows, 20, 5).collect()}
    assert near and near <= pairs and len(pairs) < len(alike) / 2

    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert found == {i: "" if i in {later for _, later in near} else line for i, line in enumerate(lines)}


def test_more_edits_can_be_allowed_than_letter_counts_tell(spark):
    line = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([(0, line), (1, line + "e" * 9), (2, line + "e" * 10)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(rows.where("doc_id != 1"), most_edits=9).collect()}
    assert found == {0: line, 2: line + "e" * 10}
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(rows, most_edits=9).collect()} == {0: line, 1: "", 2: ""}


def test_lines_unlike_all_others_are_not_stored(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(3000)]
    documents = spark.createDataFrame([*enumerate(texts), (3000, texts[0] + "e")], "doc_id long, text string")
    size = lambda: sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = size()
    result = line_dedup.remove_repeated_lines(documents)
    assert size() - before < 400 * len(texts) / 4
    assert {r["doc_id"] for r in result.where("text = ''").collect()} == {3000} and result.count() == 3001


def test_a_filter_of_keys_passes_every_key_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) AS id")
    keys = key_filter(spark.range(0, 20_000, 10))
    passed, others = ({r["id"] for r in among(rows, "id", keys, wanted).collect()} for wanted in (True, False))
    assert set(range(0, 20_000, 10)) <= passed and len(passed) < 4000
    assert None in others and not passed & others and len(passed | others) == 20_000
    assert among(rows, "id", key_filter(spark.range(0))).count() == 0
