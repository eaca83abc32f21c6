"""Match misspelt keys to the known keys that were meant, without comparing all of them.

A key with at most n slips keeps at least one of the n + 1 equal pieces of the key
that was meant, moved by at most n characters. Pieces are joined by equality, and only
keys that share one are compared. The number of pieces doesn't grow with the length of
a key, unlike the variants that leave out some characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fewest characters of a key, and the slips allowed from there on.
SHORTEST = 4
LONG = 8


def _piece(length: Column, slips: int, at: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a key."""
    start, end = (F.floor(length * i / (slips + 1)).cast("int") for i in (at, at + 1))
    return start, end - start


def _known_pieces(known: DataFrame) -> DataFrame:
    size = F.char_length("skill_key")
    pieces = []
    for slips in (1, 2):
        for at in range(slips + 1):
            start, length = _piece(size, slips, at)
            pieces.append(_named(slips, size, at, F.substring("skill_key", start + 1, length)))
    return known.select("skill_key", F.explode(F.array(*pieces)).alias("piece")).select("skill_key", "piece.*")


def _named(slips: int, size: Column, at: int, text: Column) -> Column:
    return F.struct(F.lit(slips).alias("slips"), size.cast("int").alias("size"), F.lit(at).alias("at"), text.alias("text"))


def _tag_pieces(tags: DataFrame, slips: int) -> DataFrame:
    """Every piece that a known key may have left in a tag, for all lengths the known key may have."""
    size, pieces = F.char_length("tag"), []
    for longer in range(-slips, slips + 1):
        for at in range(slips + 1):
            start, length = _piece(size + longer, slips, at)
            for moved in range(-slips, slips + 1):
                inside = (start + moved >= 0) & (start + moved + length <= size)
                pieces.append(F.when(inside, _named(slips, size + longer, at, F.substring("tag", start + moved + 1, length))))
    pieces = F.array_distinct(F.array_compact(F.array(*pieces)))
    return tags.select("tag", F.explode(pieces).alias("piece")).select("tag", "piece.*")


def meant_keys(tags: DataFrame, known: DataFrame) -> DataFrame:
    """``tag, skill_key, distance`` for every known key that may have been meant by a tag.

    ``tags`` has distinct ``tag`` texts and ``known`` distinct ``skill_key`` texts. A tag of
    8 characters or more may have two characters inserted, deleted or replaced, one
    of 4 to 7 characters one, and a shorter one none.
    """
    size = F.char_length("tag")
    pieces = _tag_pieces(tags.where((size >= SHORTEST) & (size < LONG)), 1).union(_tag_pieces(tags.where(size >= LONG), 2))
    near = pieces.join(_known_pieces(known), ["slips", "size", "at", "text"]).select("tag", "skill_key", "slips").distinct()
    near = near.withColumn("distance", F.levenshtein("tag", "skill_key"))
    return near.where(F.col("distance") <= F.col("slips")).select("tag", "skill_key", "distance")
