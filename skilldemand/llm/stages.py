"""Tables between the steps of an operator, and fetching texts for some documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skilldemand.llm.texts import slices
from skilldemand.session import scratch_dir

# The filter holds this many bits whatever the input; past its capacity it
# lets more documents through, which the join behind it removes.
FILTER_BITS = 1 << 24
_BITMAP_BITS = 8 * 4096  # of one bitmap built by Spark's bitmap_construct_agg


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Later steps then read columns of a finished table instead of repeating the
    work, also after an executor is lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_likely(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key may occur in ``keys``, and the rows whose key doesn't.

    A bit filter of fixed size is broadcast, so that a join which concerns few
    of the documents doesn't shuffle all texts. The first part holds every row
    with a match and a few others; join it with ``keys`` for the exact set.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, place = F.floor(bit / _BITMAP_BITS).cast("int"), bit % _BITMAP_BITS
    bitmaps = keys.select(bucket.alias("_bucket"), place.alias("_place")).groupBy("_bucket")
    bitmaps = bitmaps.agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shifted = F.call_function("shiftright", byte, (place % 8).cast("int"))
    marked = F.coalesce(shifted.bitwiseAND(F.lit(1)) == 1, F.lit(False))
    met = docs.withColumn("_bucket", bucket).join(F.broadcast(bitmaps), "_bucket", "left")
    return met.where(marked).select(docs.columns), met.where(~marked).select(docs.columns)


def widened(df: DataFrame, added: dict[str, str]) -> StructType:
    """The schema of ``df`` with further columns (name to type) behind its own."""
    schema = StructType([StructField(f.name, f.dataType, True) for f in df.schema])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return schema


def rewrite(
    docs: DataFrame,
    notes: DataFrame,
    change: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added: dict[str, str],
) -> DataFrame:
    """Rewrite every text, given what ``notes`` holds for its ``doc_id``.

    ``notes`` has one row per ``doc_id``, with one further column; documents
    without a row get null there. ``change`` gets batches with all columns and
    returns the new ``text`` and the ``added`` columns (name to Spark type).
    The result has the columns of ``docs``, then the added ones; an input
    column named like an added one or like the notes gives way to it. Only documents that may
    have notes are shuffled.
    """
    (note,) = [c for c in notes.columns if c != "doc_id"]
    docs = docs.select([c for c in docs.columns if c not in added and c != note])
    few, rest = split_likely(docs, notes)
    joined = few.join(notes.hint("shuffle_hash"), "doc_id", "left").select(*docs.columns, note)
    both = joined.unionByName(rest.withColumn(note, F.lit(None).cast(notes.schema[note].dataType)))
    schema = widened(docs, added)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            new = change(batch)
            columns = [new[f.name] if f.name in new else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return both.mapInArrow(changed, schema)
