"""Finding secrets in texts: known forms, and random-looking strings by their entropy.

Everything runs as column expressions. A match's place comes from splitting the text
at the pattern: the pieces between matches and the matches themselves add up to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.llm.shared import table

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A run of key characters that has a letter and a digit; only a run's start is tried.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Random-looking strings that are no secrets: UUIDs, dates in names, placeholders.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(.*[^0-9])?(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}([^0-9].*)?$",
    r"(?i)example|placeholder|changeme|dummy|xxxx",
]
#: Words and short numbers; strings made of these, joined by the marks, are no secrets either.
PLAIN_PART, MARKS = r"^([A-Za-z]{2,}|[0-9]{1,4})$", "-_/=+"
#: Classes of characters and the peak entropy, in bits, that 99 of 100 random strings of 20 such characters reach.
#: A string belongs to the first class that fits.
CLASS_BITS = {r"^[0-9a-fA-F]+$": 2.9, r"^[^A-Z]+$": 3.4, r"^[^a-z]+$": 3.3, r"": 3.6}
SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """The matches of a pattern as (start, kind, end) in code points, only those that `keep` accepts."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(between, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    kept = keep or (lambda match: F.lit(True))

    def add(done: Column, pair: Column) -> Column:
        start = done.at + pair.gap
        end = start + F.length(pair.match)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(kept(pair.match), F.concat(done.found, F.array(span))).otherwise(done.found).alias("found"))

    whole = F.filter(pairs, lambda pair: pair.match.isNotNull())
    none = F.array().cast(SPAN)
    found = F.aggregate(whole, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found")), add, lambda done: done.found)
    return F.when(text.rlike(pattern), found).otherwise(none)


def peak_entropy(text: Column, width: int = 20) -> Column:
    """The highest Shannon entropy, in bits a character, of any `width` characters in a row.

    The sum of n log2 n over the window's character counts n is kept up to date as the
    window moves: only the counts of the character that enters and the one that
    leaves change.
    """
    bits = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def move(state: Column, entering: Column) -> Column:
        full = F.length(state.window) == width
        gone = F.when(full, count(state.window, F.left(state.window, F.lit(1)))).otherwise(0)
        rest = F.when(full, F.substring(state.window, 2, width)).otherwise(state.window)
        there = count(rest, entering)
        total = state.total - bits(gone) + bits(gone - 1) + bits(there + 1) - bits(there)
        peak = F.when(F.length(rest) == width - 1, F.greatest(state.peak, F.lit(math.log2(width)) - total / width)).otherwise(state.peak)
        return F.struct(F.concat(rest, entering).alias("window"), total.alias("total"), peak.alias("peak"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.split(text, ""), start, move, lambda state: state.peak)


def find_secrets(texts: DataFrame, class_bits: dict[str, float] = CLASS_BITS) -> DataFrame:
    """Add `secrets` to rows with a `text`: an array of (start, kind, end), sorted.

    `kind` is a place in KINDS. Assigned values, access keys and long hexadecimal
    strings are found by their form; a match counts whole, and matches of one kind
    don't overlap. Other strings count when their peak entropy reaches that of their
    class of characters in `class_bits`, unless ALLOWED covers them or a form has
    already found them. A null or empty text holds none. Every row is kept, with its
    columns, but for one named `secrets`, which is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6
    known = F.concat(spans(text, ASSIGN, "assign", long_value), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))

    def random(match: Column) -> Column:
        allowed = F.forall(F.split(F.rtrim(match, F.lit(MARKS)), f"[{MARKS}]+"), lambda part: part.rlike(PLAIN_PART))
        for pattern in ALLOWED:
            allowed = allowed | match.rlike(pattern)
        least = F.coalesce(*(F.when(match.rlike(pattern), bits) for pattern, bits in class_bits.items()))
        return F.when(allowed, False).otherwise(peak_entropy(match) >= least)

    new = lambda span: ~F.exists("secrets", lambda old: (old.start < span.end) & (span.start < old.end))
    found = texts.withColumn("secrets", known)
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", F.filter(spans(text, CANDIDATE, "entropy", random), new))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, their digest, and all spans as text."""
    name = F.array(*map(F.lit, KINDS))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(name, s.kind), s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s.kind < KINDS.index("entropy"))
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
