"""Packing documents into fixed-length token sequences.

Each partition keeps a fixed number of open windows. A document's full-length
runs become windows of their own; the rest goes into the open window that it
fills best. When none can hold it, the fullest window is closed, after topping it
up from the document if its gap is worth a cut. What is left open at the end of
every partition is packed once more across partitions.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from landed_margin.llm.shared import arrow_rows, checkpointed, table
from landed_margin.llm.shingles import runs_of

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
PIECES = StructType([StructField(name, LongType()) for name in PIECE_COLUMNS])
#: Sequences one task can number: its partition number stands above these bits.
SEQUENCE_BITS = 32
#: Words whose token ids a worker remembers: so many recent ones, and as many older ones.
REMEMBERED_WORDS = 750_000
#: Words that the tokenizer gets as one text; it is slower with long ones.
AT_ONCE = 200
#: Punctuation that often ends a word and never ends a special token.
CLOSING = ".,;:!?*#$%&)]\""
#: White space beyond ASCII, and a table that makes that of ASCII blanks (other control characters have token ids).
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_remembered: dict[str, list[dict[str, bytes]]] = {}


@dataclass
class Window:
    """An open sequence: the pieces placed so far and the tokens they take."""

    used: int = 0
    pieces: list[tuple] = field(default_factory=list)


class WordEncoder:
    """Token ids of whole texts, encoding every distinct word once per worker.

    This fits tokenizers that lower-case, split on white space and drop it, and
    keep letters and punctuation apart, so that a text's ids are those of its words
    in order. Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.memory = _remembered.setdefault(definition, [{}, {}])

    def encode(self, texts: list[str]) -> list[bytes]:
        if any(not text.isascii() and WIDE_SPACE.search(text) for text in texts):
            texts = [WIDE_SPACE.sub(" ", text) for text in texts]
        parts = [b"", *(text.encode() for text in texts), b""]
        data = np.frombuffer(b" ".join(parts).translate(BLANKS), np.uint8)
        starts, words = runs_of(data, data != 32)
        encoded = words.dictionary_encode()
        found = self.encode_words(encoded.dictionary.cast(pa.large_string()).to_pylist())
        # Every word's ids are gathered from those of the distinct words, which lie one after another.
        ids, places = np.frombuffer(b"".join(found), "<u4"), encoded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        firsts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        bounds = np.append(0, np.cumsum(lengths))
        tokens = ids[np.repeat(firsts - bounds[:-1], lengths) + np.arange(bounds[-1])]
        texts_at = np.cumsum([len(part) + 1 for part in parts[:-1]])
        cuts = bounds[np.searchsorted(starts, texts_at)].tolist()
        return [tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode_words(self, distinct: list[str]) -> list[bytes]:
        if len(self.memory[0]) > REMEMBERED_WORDS:
            self.memory[:] = {}, self.memory[0]
        words, older = self.memory
        new = set(distinct).difference(words)
        words.update((word, older[word]) for word in new & older.keys())
        parts = {word: _parts(word) for word in new if word not in words}
        unknown = list({part for pair in parts.values() for part in pair}.difference(words))
        if unknown:
            lists = [unknown[start : start + AT_ONCE] for start in range(0, len(unknown), AT_ONCE)]
            encoded = self.tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False)
            ids = np.concatenate([np.array(part.ids, dtype="<u4") for part in encoded]).tobytes()
            word = np.concatenate([np.array(part.word_ids, dtype=np.int64) + number * AT_ONCE for number, part in enumerate(encoded)])
            bounds = (np.searchsorted(word, np.arange(len(unknown) + 1)) * 4).tolist()
            words.update((w, ids[a:b]) for w, a, b in zip(unknown, bounds, bounds[1:]))
        words.update((word, b"".join(map(words.__getitem__, pair))) for word, pair in parts.items() if len(pair) > 1 or pair[0] != word)
        return list(map(words.__getitem__, distinct))


def _parts(word: str) -> tuple[str, ...]:
    """Parts that give the word's ids when encoded one by one: punctuation at its end is always a token run of its own, and case doesn't matter."""
    stem = word.rstrip(CLOSING)
    if not stem or not stem[-1].isalnum():
        return (word,)
    tail = word[len(stem) :]
    stem = stem.lower() if stem.isascii() and stem.isalpha() else stem
    return (stem, tail) if tail else (stem,)


def _text_chunks(batch: pa.RecordBatch, characters: int = 4_000_000) -> Iterator[tuple[list[int | None], list[str]]]:
    """The batch's documents in chunks of about so many characters."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size >= characters:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    open_windows: int = 32,
    least_cut: int = 32,
    merged_partitions: int = 64,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most `length` tokens.

    `tokenizer` is the definition (JSON text) of a word-level tokenizer; each
    document's ids are followed by `end_id`. Returns one row per piece: doc_id,
    start (ids of the document before it), length, ids_crc32, doc_tokens,
    sequence_id and offset in the sequence. Every id lies in exactly one piece,
    and offsets in a sequence have no gaps.

    A null text counts as empty and gives one piece with `end_id` alone. Repeated
    rows are packed as often as they occur. An empty table gives no rows. Other
    columns are ignored. A window is closed with a gap of fewer than `least_cut`
    tokens; windows left open by every `merged_partitions` partitions are packed
    again by one task, so no task's work grows with the input.
    """
    shape = StructType([*PIECES.fields, StructField("closed", BooleanType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = WordEncoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << SEQUENCE_BITS
        windows: list[Window] = []
        rows: list[tuple] = []

        def close(window: Window, closed: bool = True) -> None:
            nonlocal number
            rows.extend((*piece, number, offset, closed) for offset, piece in window.pieces)
            number += 1

        def place(window: Window, piece: tuple) -> None:
            window.pieces.append((window.used, piece))
            window.used += piece[2]

        for batch in batches:
            for doc_ids, texts in _text_chunks(batch):
                for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4

                    def piece(start: int, size: int) -> tuple:
                        return doc_id, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), total

                    start = total - total % length
                    for full in range(0, start, length):
                        close(Window(length, [(0, piece(full, length))]))
                    while start < total:
                        rest = total - start
                        fitting = [w for w in windows if w.used + rest <= length]
                        if fitting:
                            target = max(fitting, key=lambda w: w.used)
                        elif len(windows) < open_windows:
                            windows.append(target := Window())
                        else:
                            target = max(windows, key=lambda w: w.used)
                            gap = length - target.used
                            if gap >= least_cut:
                                place(target, piece(start, gap))
                                start += gap
                            close(target)
                            windows.remove(target)
                            continue
                        place(target, piece(start, rest))
                        start = total
                        if target.used == length:
                            close(target)
                            windows.remove(target)
                yield arrow_rows(rows, shape)
                rows.clear()
        for window in windows:
            close(window, closed=False)
        yield arrow_rows(rows, shape)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack pieces whole, largest first, into the fullest window that holds them."""
        from pyspark import TaskContext

        pieces = [piece for batch in batches for piece in zip(*(column.to_pylist() for column in batch.columns))]
        pieces.sort(key=lambda piece: (-piece[2], piece[0] is None, piece[0] or 0, piece[1]))
        first = (1 << 62) + (TaskContext.get().partitionId() << SEQUENCE_BITS)
        free: dict[int, list[int]] = {}
        used: list[int] = []
        rows = []
        for piece in pieces:
            size = piece[2]
            room = next((r for r in range(size, length) if free.get(r)), None)
            window = len(used) if room is None else free[room].pop()
            if room is None:
                used.append(0)
            rows.append((*piece[:5], first + window, used[window]))
            used[window] += size
            free.setdefault(length - used[window], []).append(window)
        yield arrow_rows(rows, PIECES)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    placed = checkpointed(texts.mapInArrow(pack, shape))
    tasks = -(-placed.rdd.getNumPartitions() // merged_partitions)
    left = placed.where(~F.col("closed")).select(PIECES.names).repartition(max(1, tasks))
    return placed.where("closed").select(PIECES.names).unionByName(left.mapInArrow(merge, PIECES))


def tokenizer_definition(folder: str | None = None) -> str:
    """The word-level tokenizer's definition, from a folder of tokenizers (by default TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_definition())
