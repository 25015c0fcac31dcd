"""Removing lines that an earlier line repeats, exactly or up to a few typed characters.

The longer a line, the more edits are allowed. Lines within d edits are found by d + 1
segments of the shorter line, one half of them counted from its start and the other
from its end. One half holds fewer edits than segments, so one of its segments occurs
unchanged in the other line, moved by no more places than segments lie outside it.
Segments are matched by hash, and only lines that share one are looked at again. An
edit adds one letter at most and takes one away, so pairs whose letter counts differ by
more are dropped at once; Spark's banded edit distance verifies the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landed_margin.llm.shared import among, key_filter, stored, table

#: Lines of this length and more are cut into segments of one size.
LONGEST_BASE = 2000
#: Two lines' letters are compared before and after each of the places that part them so.
PARTS = 5
#: These letters are counted one by one, and all other characters together.
FREQUENT = "etaoinshrdlucmf"


def letter_counts(text: Column | str) -> Column:
    """How often a text has each frequent letter, and other characters: 16 counts of four bits, modulo 16."""
    length = F.length(text)
    counts = [length - F.length(F.replace(text, F.lit(letter), F.lit(""))) for letter in FREQUENT]
    counts.append(length - reduce(Column.__add__, counts))
    return reduce(Column.bitwiseOR, (F.shiftleft((count % 16).cast("long"), 4 * place) for place, count in enumerate(counts)))


def letters_gained(a: Column, b: Column) -> Column:
    """How many more characters b has than a, over the classes where it has more; exact if no class differs by more than seven."""
    every = lambda byte: F.lit(int.from_bytes(bytes([byte] * 8), "big"))
    gained = []
    for shift in (0, 4):  # every other count, so that each has a byte to itself
        less, more = (F.shiftright(counts, shift).bitwiseAND(every(15)) for counts in (a, b))
        difference = more + every(16) - less  # modulo 16, so 8 to 15 stand for -8 to -1
        lost = difference.bitwiseAND(every(8))
        gained.append(difference.bitwiseAND(every(7) - lost + F.shiftright(lost, 3)))
    return (gained[0] + gained[1]) % 255  # the sum of the bytes


def base_length(length: Column, per_edit: int, most_edits: int) -> Column:
    """The least length of the class that a line belongs to; null for lines too short for an edit.

    Lines of a class share their number of edits and their segments' size.
    """
    bases, base = [], per_edit
    while base < LONGEST_BASE:
        bases.append(base)
        step = base + max(base // 4, most_edits + 1)
        base = min(step, (base // per_edit + 1) * per_edit) if base < per_edit * most_edits else step
    return F.greatest(F.lit(None).cast("int"), *(F.when(length >= base, base) for base in bases))


def allowed_edits(base: Column, per_edit: int, most_edits: int) -> Column:
    return F.least(F.floor(base / per_edit), F.lit(most_edits)).cast("int")


def segments(edits: Column, most_edits: int) -> Column:
    """A line's segments by (from_end, number, shift), with all shifts by which edits can have moved them."""
    choices = []
    for count in range(1, most_edits + 1):
        sides = [(0, number) for number in range(count // 2 + 1)] + [(1, number) for number in range(count - count // 2)]
        choices.append(F.array(*(F.struct(F.lit(side).alias("from_end"), F.lit(number).alias("number"), F.lit(shift).alias("shift")) for side, number in sides for shift in range(-number, number + 1))))
    return F.element_at(F.array(*choices), edits)


def keyed_segments(lines: DataFrame, per_edit: int, most_edits: int) -> DataFrame:
    """A row per segment of lines (line, and other columns), with its key in place of the text.

    The key tells what the segment holds and where it belongs. A line has its `own`
    segments, and those that edits can have moved there from a line as long or shorter.
    `first` is the key of the text at the line's start.
    """
    kept = [name for name in lines.columns if name != "line"]
    edits = lambda base: allowed_edits(F.col(base), per_edit, most_edits)
    sized = lines.withColumn("length", F.length("line")).withColumn("class", base_length(F.col("length"), per_edit, most_edits)).where("class is not null")
    shorter = base_length(F.col("length") - edits("class"), per_edit, most_edits)
    classed = sized.withColumn("base", F.explode(F.array_distinct(F.array("class", shorter)))).where("base is not null")
    cut = classed.withColumn("size", F.floor(F.col("base") / (edits("base") + 1)).cast("int")).withColumn("segment", F.explode(segments(edits("base"), most_edits)))
    from_end, number, shift = (F.col(f"segment.{name}") for name in ("from_end", "number", "shift"))
    start = F.when(from_end == 0, F.col("size") * number).otherwise(F.col("length") - F.col("size") * (number + 1)) + shift + 1
    key = F.xxhash64("base", from_end, number, F.substring("line", start, F.col("size")))
    first = F.xxhash64("base", F.lit(0), F.lit(0), F.substring("line", F.lit(1), F.col("size")))
    own = (shift == 0) & (F.col("base") == F.col("class"))
    return cut.where(start > 0).select(key.alias("key"), *kept, own.alias("own"), first.alias("first"))


def shared_segments(lines: DataFrame, per_edit: int, most_edits: int) -> DataFrame:
    """The segments that different lines share: key, short (a hash of the line that takes little room)."""
    group = Window.partitionBy("key")
    keyed = keyed_segments(lines.select("line", F.hash("line").alias("short")), per_edit, most_edits).select("key", "short")
    keyed = keyed.withColumns({"least": F.min("short").over(group), "most": F.max("short").over(group)})
    return keyed.where("least != most").select("key", "short").distinct()


def pairs_to_compare(distinct: DataFrame, per_edit: int, most_edits: int, keys: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b, edits) of lines (line_id, line) that can be similar; a is the shorter one.

    `keys` can be a filter of the segments that lines share. No similar pair is left out.
    Edits before a place change the letters up to there, counted from the start, and
    edits after it those counted from the end. So, wherever two lines are parted, the
    differences on both sides add up to no more than all edits. Letter counts can tell
    up to seven; if more are allowed, only lengths are compared.
    """
    length = F.length("line")
    rounded = F.floor(length / 16).cast("int") * 16
    edits = allowed_edits(base_length(length, per_edit, most_edits), per_edit, most_edits)
    parts = [F.floor(rounded * part / PARTS).cast("int") for part in range(1, PARTS)]
    counts = {"letters": letter_counts(F.col("line"))}
    counts |= {f"front{i}": letter_counts(F.substring("line", F.lit(1), part)) for i, part in enumerate(parts)}
    counts |= {f"back{i}": letter_counts(F.substring("line", length - rounded + part + 1, rounded)) for i, part in enumerate(parts)}
    known = distinct.select("line_id", "line", length.alias("chars"), edits.alias("edits"), *(count.alias(name) for name, count in counts.items()))
    keyed = keyed_segments(known, per_edit, most_edits)
    keyed = stored(among(keyed, "key", keys) if keys else keyed)

    a, b = keyed.where("own").alias("a"), keyed.alias("b")
    gained = lambda name: letters_gained(F.col(f"a.{name}"), F.col(f"b.{name}"))
    longer, edits = F.col("b.chars") - F.col("a.chars"), F.col("a.edits")
    like = longer.between(0, edits) & ((longer > 0) | (F.col("a.line_id") < F.col("b.line_id")))
    if most_edits <= 7:
        apart = F.floor(F.col("a.chars") / 16) != F.floor(F.col("b.chars") / 16)  # then they are parted at different places
        like &= gained("letters") <= edits
        for i in range(len(parts)):
            like &= apart | (gained(f"front{i}") + gained(f"back{i}") <= edits)
    once = (F.col("a.key") == F.col("a.first")) | (F.col("a.first") != F.col("b.first"))  # lines that begin alike meet there only
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & once & like)
    return pairs.select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"), edits.alias("edits")).distinct()


def near_repeats(lines: DataFrame, per_edit: int, most_edits: int) -> DataFrame:
    """The lines (hash) that differ by few edits from one that comes earlier, from lines (hash, at, line)."""
    shared = stored(shared_segments(lines, per_edit, most_edits))
    some = among(lines.withColumn("short", F.hash("line")), "short", key_filter(shared.select("short").distinct()))
    distinct = stored(some.groupBy(F.col("hash").alias("line_id")).agg(F.min("at").alias("first"), F.first("line").alias("line")))
    pairs = stored(pairs_to_compare(distinct, per_edit, most_edits, key_filter(shared.select("key").distinct())))
    side = lambda name: distinct.select(F.col("line_id").alias(name), F.col("first").alias(f"{name}_first"), F.col("line").alias(f"{name}_line"))
    close = F.levenshtein("a_line", "b_line", most_edits).between(0, F.col("edits"))
    similar = pairs.join(side("a"), "a").join(side("b"), "b").where(close)
    return similar.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("hash")).distinct()


def repeated_lines(documents: DataFrame, per_edit: int = 20, most_edits: int = 5) -> DataFrame:
    """The places of lines to remove: doc_id, places (an array of line numbers from 0)."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where(F.col("line").rlike(r"\S"))
    lines = lines.select(F.xxhash64("line").alias("hash"), F.struct("doc_id", "place").alias("at"), "line")
    near = stored(near_repeats(lines, per_edit, most_edits))
    places = lines.select("hash", "at")
    firsts = places.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n")).join(near.withColumn("copied", F.lit(True)), "hash", "left")
    removed = places.join(firsts.where("copied or n > 1"), "hash").where(F.col("copied") | (F.col("at") != F.col("first")))
    return stored(removed.groupBy("at.doc_id").agg(F.collect_set("at.place").alias("places")))


def remove_repeated_lines(documents: DataFrame, per_edit: int = 20, most_edits: int = 5) -> DataFrame:
    """The documents without lines that repeat an earlier line.

    A line repeats another that comes earlier, by doc_id and place, if they are equal or
    few characters have to be inserted, deleted or replaced between them: one for every
    `per_edit` characters of the shorter line, and `most_edits` at most. Blank lines are
    kept, as they part paragraphs. Every row stays, with
    all its columns in their order; a text whose lines all go becomes empty. A null
    text stays null, and rows with a null doc_id stay as they are. Rows that repeat a
    doc_id are treated alike.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    places = repeated_lines(texts, per_edit, most_edits).select(F.col("doc_id").alias("_repeat_in"), F.col("places").alias("_repeats"))
    ids = key_filter(places.select("_repeat_in"))
    joined = among(documents, "doc_id", ids).join(places, F.col("doc_id") == F.col("_repeat_in"), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, place: ~F.array_contains("_repeats", place))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cut = joined.select(*(text.alias(name) if name == "text" else F.col(f"`{name}`") for name in documents.columns))
    return among(documents, "doc_id", ids, False).union(cut)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
