"""Pack tokenized documents into training sequences of bounded length.

Documents are cut into full pieces and a remainder. Only the histogram of piece
lengths, at most one count per length, reaches the driver. There, lengths are
placed longest first, each into the packs with the most room, which yields
packing patterns with counts. Pieces find their pattern by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilldemand.llm.stages import stored
from skilldemand.llm.texts import slices

LENGTH = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_PER_BLOCK = 100_000
# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def full_tokenizer(folder: str):
    """The tokenizer that defines the ids, loaded only for texts that need it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


@cache
def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, by the vocabulary in ``folder``.

    Most texts are encoded from the merge ranks alone, which is faster and gives
    the same ids. The full tokenizer encodes those with an added token, such as
    an end-of-text mark, and those with runs too long for the other's pattern.
    """
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        added = [token["content"] for token in json.load(file)["added_tokens"]]

    def encode(text: str) -> np.ndarray:
        if not any(token in text for token in added):
            try:
                return fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # the pattern ran out of stack
                pass
        return np.array(full_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pieces(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each text, add the end id, and cut: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in slices(batches):
            sizes, sums = [], []
            for text in batch.column("text").to_pylist():
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                sizes.append(len(ids))
                sums += [zlib.crc32(ids[at : at + length]) for at in range(0, len(ids), length)]
            tokens = np.array(sizes)
            counts = -(-tokens // length)
            row = np.repeat(np.arange(len(counts)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
            ids = batch.column("doc_id").take(pa.array(row))
            columns = [start, np.minimum(length, tokens[row] - start), np.array(sums, np.int64), tokens[row]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], length: int = LENGTH) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns to pack ``histogram`` (piece length to count) into sequences of ``length``.

    Each pattern is how many sequences follow it, and its pieces as (piece
    length, how many). Lengths are placed longest first into the packs that are
    shortest so far.
    """
    open_packs: dict[int, list[tuple[int, tuple]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max(open_packs, default=0)
            if room < size:
                each = length // size
                packs, rest = divmod(left, each)
                for count, held in ((packs, each), (1, rest)):
                    if count and held:
                        open_packs.setdefault(length - held * size, []).append((count, ((size, held),)))
                break
            count, pattern = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room]
            used = min(count, left)
            if count > used:
                open_packs.setdefault(room, []).append((count - used, pattern))
            *before, (last, held) = pattern
            longer = (*before, (last, held + 1)) if last == size else (*pattern, (size, 1))
            open_packs.setdefault(room - size, []).append((used, longer))
            left -= used
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def pack(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; one row per piece with its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``. The result has ``doc_id``, ``start``
    (the document's ids before the piece), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit integers), ``doc_tokens`` (ids of the document, with
    the closing end id), ``sequence_id`` and ``offset`` (the piece's place in
    that sequence). A null or empty text has the end id alone.
    ``tokenizer_dir`` holds the vocabulary files, in the environment variable
    TOKENIZER_DIR unless given.
    """
    cut = stored(pieces(docs, length, tokenizer_dir), "pieces")
    histogram = {row[0]: row[1] for row in cut.groupBy("length").count().collect()}
    ranges, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, pattern in packing_patterns(histogram, length):
        at = 0
        for size, held in pattern:
            ranges.append((size, taken[size], taken[size] + count * held, held, sequence, at))
            taken[size] += count * held
            at += size * held
        sequence += count
    schema = "length long, low long, high long, held long, first_sequence long, at long"
    places = cut.sparkSession.createDataFrame(ranges, schema)

    blocks = sum(histogram.values()) // PIECES_PER_BLOCK + 1
    cut = cut.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    counts = cut.groupBy("length", "block").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col("count")
    counts = counts.select("length", "block", before.alias("before"))
    order = Window.partitionBy("length", "block").orderBy("doc_id", "start", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(order) - 1).join(counts, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= low AND rank < high")
    nth = F.col("rank") - F.col("low")
    return placed.select(
        *["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
        (F.col("first_sequence") + F.floor(nth / F.col("held"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("held") * F.col("length")).alias("offset"),
    )
