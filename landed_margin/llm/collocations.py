"""Finding phrases whose words occur together more often than their parts suggest.

Tasks count the phrases of a slice of text at a time with array operations, and Spark
adds the slices up. Phrases of three and more words are counted only where both shorter
phrases in them can be frequent, as most others occur once or twice. What is frequent is
kept as one stream of counts, which is read in two orders: by leading words and by
trailing words. Merge joins walk the stream beside itself in those orders and give every
phrase the counts of what it starts with, what it ends with, and what extends it by a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from landed_margin.llm.shared import stored, table
from landed_margin.llm.shingles import GOLDEN, mixed, runs_of

#: What ends a piece of text becomes a full stop, what parts words a space, and A-Z lower case.
ENDS = b".,;:!?\n\x0b\x0c\r"
BYTES = bytes(46 if b in ENDS else 32 if b in b" \t" else b + 32 if 65 <= b <= 90 else b for b in range(256))
UNKNOWN = "und"
COUNTS = "lang string, phrase binary, count long"
#: The filter of frequent phrases has 16 bits a phrase, and at most 16 MB. Beyond that it lets more rare phrases pass.
FILTER_BITS, LARGEST_FILTER = 16, 2**27


def words_of(texts: Sequence[bytes]) -> pa.Array:
    """The words of all texts in order, with a full stop wherever a piece ends; the first is a full stop."""
    joined = b" . " + b".".join(texts).translate(BYTES).replace(b".", b" . ") + b" "
    data = np.frombuffer(joined, np.uint8)
    return runs_of(data, data != 32)[1]


def slices(texts: pa.Array, longest: int, size: int) -> Iterator[tuple[pa.Array, int]]:
    """The texts' words in slices of at most `size`, and how many are its own; the rest starts the next slice too."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy()) // (8 * size)
    for number in np.unique(sizes):
        first, last = np.searchsorted(sizes, [number, number + 1])
        words = words_of(texts[first:last].to_pylist())
        for start in range(0, len(words), size):
            yield words.slice(start, size + longest - 1), size


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the phrase of `length` words that starts at each place, from the words' hashes."""
    count = len(words) - length + 1
    found = np.zeros(max(count, 0), np.uint64)
    for place in range(length if count > 0 else 0):
        found = mixed(found * GOLDEN + words[place : place + count])
    return found


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def filter_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter that stand for a phrase."""
    return (hashes % np.uint64(bits)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def phrase_counts(words: pa.Array, length: int, own: int, shorter: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The phrases of `length` words that start in the first `own` words, and their counts.

    A full stop belongs to no phrase, and no phrase spans one. With `shorter`, the filter
    of frequent phrases that are a word shorter, others are passed over.
    """
    encoded = pc.dictionary_encode(pa.concat_arrays([pa.array([b"."], words.type), words]))
    vocabulary, ids = encoded.dictionary, encoded.indices.to_numpy()[1:].astype(np.int64)
    starts = max(0, min(own, len(ids) - length + 1))
    possible = np.ones(starts, bool)
    for place in range(length):
        possible &= ids[place : place + starts] > 0
    if shorter is not None:
        hashes = phrase_hashes(word_hashes(vocabulary.to_pylist())[ids], length - 1)
        one, two = filter_places(hashes, 8 * len(shorter))
        frequent = (shorter[one >> 3] >> (one & 7)) & (shorter[two >> 3] >> (two & 7)) & 1 > 0
        possible &= frequent[:starts] & frequent[1 : starts + 1]
    places = np.flatnonzero(possible)
    codes = ids[places]
    for place in range(1, length):
        codes = codes if place == 1 else np.unique(codes, return_inverse=True)[1]
        codes = codes * len(vocabulary) + ids[places + place]
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    parts = [vocabulary.take(pa.array(ids[places[first] + place])) for place in range(length)]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type)), counts


def _slice_counts(lengths: Sequence[int], size: int, shorter: bytes | None) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shorter is None else np.frombuffer(shorter, np.uint8)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                for words, own in slices(texts, max(lengths), size):
                    for length in lengths:
                        phrases, found = phrase_counts(words, length, own, bits)
                        if length == 1:
                            phrases, found = pa.concat_arrays([phrases, pa.array([b""], phrases.type)]), np.append(found, found.sum())
                        columns = [pa.repeat(lang, len(found)), phrases.cast(pa.binary()), pa.array(found, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])

    return counts


def _marked(bits: int) -> Callable:
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [phrase.split(b" ") for phrase in batch["phrase"].to_pylist()]
            hashes = [phrase_hashes(word_hashes(words), len(words))[0] for words in phrases]
            places = np.concatenate(filter_places(np.array(hashes, np.uint64), bits))
            yield pa.RecordBatch.from_arrays([pa.array(places >> 6), pa.array(np.left_shift(1, places & 63))], names=["word", "bit"])

    return marked


def phrase_filter(phrases: DataFrame) -> bytes:
    """A Bloom filter that every one of the phrases passes, and few others."""
    bits = min(LARGEST_FILTER, 1 << (FILTER_BITS * phrases.count() + 64).bit_length())
    marks = phrases.select(F.col("phrase").cast("binary").alias("phrase")).mapInArrow(_marked(bits), "word long, bit long")
    marks = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(bits // 64, "<i8")
    words[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return words.tobytes()


def frequent_phrases(documents: DataFrame, longest: int, least: int, slice_words: int = 1_000_000) -> DataFrame:
    """Phrases of up to `longest` words that occur `least` times: lang, phrase, count; the empty phrase counts all words."""
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def counted(lengths: Sequence[int], shorter: bytes | None = None) -> DataFrame:
        parts = texts.mapInArrow(_slice_counts(lengths, slice_words, shorter), COUNTS)
        # Slices are summed up already, so they go to the shuffle as they are.
        totals = parts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        frequent = totals.where((F.col("count") >= least) | (F.length("phrase") == 0))
        return stored(frequent.select("lang", F.col("phrase").cast("string").alias("phrase"), "count"))

    latest = found = counted([1, 2][:longest])
    for length in range(3, longest + 1):
        latest = counted([length], phrase_filter(latest.where(F.size(F.split("phrase", " ")) == length - 1)))
        found = found.unionByName(latest)
    return found


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Each language's strongest phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are compared without regard to the case of A-Z. Punctuation and line breaks end
    a piece, blanks and tabs part words, and a phrase lies within a piece. A phrase of two
    to `longest` words that occurs a times, `least` at the fewest, is cut in two where
    1,000,000 a² / (l r) is smallest, with l and r the counts of its parts; that value,
    rounded down, is its score. A phrase is left out if a longer one that holds it occurs
    at least `share` percent as often. n counts the language's words. The first `top` by
    score are returned, ties by a and then by the phrase's bytes.

    Documents without lang count as `und`. Null and empty texts hold no words, and an empty
    table gives no rows. Repeated rows count each time. Other columns are ignored.
    """
    stream = frequent_phrases(documents, longest, least).withColumn("words", F.split("phrase", " "))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    candidates = stream.where("size(words) > 1")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    by_start = stream.select("lang", F.col("phrase").alias("start"), F.col("count").alias("l"))
    by_end = stream.select("lang", F.col("phrase").alias("end"), F.col("count").alias("r"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "k", part(1, F.col("k")).alias("start"), part(F.col("k") + 1, F.size("words")).alias("end"))
    cuts = cuts.join(by_start.hint("merge"), ["lang", "start"]).join(by_end.hint("merge"), ["lang", "end"])
    score = F.expr("(1000000 * cast(a as decimal(19,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("size(words) > 2")
    inner = F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words")))).alias("phrase")
    extended = longer.select("lang", inner, "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    alone = lowest.join(extended.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * exact("longer") < share * exact("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = stream.where("phrase = ''").select("lang", F.col("count").alias("n"))
    columns = [F.col(name).cast(LongType()).alias(name.split(".")[-1]) for name in ("a", "cut.l", "cut.r", "n", "cut.score")]
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast(LongType()).alias("rank"), "phrase", *columns)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
