"""Secrets in long texts and odd rows, and peak entropy against a plain count. All credentials are made up for the test."""

import math
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from landed_margin.llm import secret_scan

LETTERS = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")


def test_peak_entropy_matches_a_plain_count(spark):
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(LETTERS[:size], length)) for size in (1, 3, 9, 60) for length in (1, 19, 20, 21, 90)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in rows.select("text", secret_scan.peak_entropy(F.col("text")).alias("peak")).collect():
        windows = [Counter(row.text[i : i + 20]) for i in range(len(row.text) - 19)]
        plain = max((-sum(n / 20 * math.log2(n / 20) for n in window.values()) for window in windows), default=0)
        assert abs(row.peak - plain) < 1e-9


def test_strings_of_a_million_characters(spark):
    letters = [letter for letter in LETTERS if letter not in "xX"]  # four of them in a row mark a placeholder
    random = "".join(np.random.default_rng(3).choice(letters, 1_000_000))
    texts = ["ab-12-" * 170_000, random, "ab-12-" * 170_000 + "x9Kq2LmZ7vTr4WpB8nYc3Hd6"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = {row.doc_id: [(s.start, s.end) for s in row.secrets] for row in secret_scan.find_secrets(rows).collect()}
    assert found == {0: [], 1: [(0, 1_000_000)], 2: [(0, len(texts[2]))]}
    assert time.monotonic() - began < 300


def test_words_joined_by_marks_are_no_secrets(spark):
    texts = ["release-notes-2024_final-version", "some/path/to/file-12/index==", "-release-notes-2024-final-vers1on9Xk2", "a1b2c3d4e5f6g7h8i9j0k1l2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [len(row.secrets) > 0 for row in secret_scan.find_secrets(rows).orderBy("doc_id").collect()] == [False, False, True, True]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x", 5), (1, None, "x", 5), (None, "token=abcdef", None, 6)], "doc_id long, text string, secrets string, start int")
    found = secret_scan.find_secrets(rows)
    assert found.columns == rows.columns and sorted(len(row.secrets) for row in found.collect()) == [0, 0, 1]
    assert secret_scan.find_secrets(rows.limit(0)).count() == 0
