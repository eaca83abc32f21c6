"""Join helpers that keep a broadcast behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a derived side may have to be broadcast. Taxonomy
# derived tables (edges, ancestor closure) sit far below this.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    Counting is an action, so pass a DataFrame that is already materialised
    (checkpointed or small). Returns the possibly hinted DataFrame and whether
    it will be broadcast.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "inner",
    salt_buckets: int = 32,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a derived dimension.

    Small dimensions are broadcast, so a hot key never meets a shuffle. A
    dimension beyond the bound is joined with the fact keys salted: each fact
    row takes one of ``salt_buckets`` salts, by a hash of the whole row so that a
    repeated task salts alike, and the dimension is replicated once per salt, which spreads a hot key over that many tasks.
    """
    small, is_broadcast = bounded_broadcast(dim, max_rows)
    if is_broadcast:
        return facts.join(small, on, how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_facts.join(salted_dim, on + ["_salt"], how).drop("_salt")
