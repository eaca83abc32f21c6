"""Match many search terms against many names without a nested-loop join.

A term matches a name when, both lower-cased, the name contains the term,
with ``%`` standing for any run of characters and ``_`` for any one. Each
term's longest literal fragment (the text between wildcards) must occur in
every matching name, so candidates come from an equi-join on one gram of that
fragment (its first 1 to 3 characters) against a gram index of the names;
``LIKE`` then checks each candidate. A term made only of wildcards matches
exactly the names at least as long as its count of ``_``, which is a join on
a small table of distinct lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilldemand.functions import text
from skilldemand.operators.joins import bounded_broadcast

GRAM = 3


def _longest(parts: F.Column) -> F.Column:
    return F.aggregate(
        parts, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc)
    )


def prepare_terms(terms: DataFrame) -> DataFrame:
    """``search_id, pattern, probe, min_len`` for every non-blank term."""
    norm = F.lower(text.strip(F.col("term")))
    anchor = _longest(F.split(norm, "[%_]"))
    return (
        terms.where(~text.is_blank(F.col("term")))
        .select(
            "search_id",
            text.like_pattern(F.col("term")).alias("pattern"),
            F.substring(anchor, 1, GRAM).alias("probe"),
            (F.length(norm) - F.length(F.regexp_replace(norm, "_", ""))).alias("min_len"),
        )
    )


def _substrings(low: F.Column, n: int) -> F.Column:
    """Every substring of length ``n`` (empty array for shorter text)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(low) - n + 1, F.lit(0)))
    return F.transform(starts, lambda i: F.substring(low, i, n))


def gram_index(names: DataFrame) -> DataFrame:
    """``gram, key``: every distinct substring of length 1 to ``GRAM`` of each lower-cased name."""
    low = F.lower(F.col("name"))
    grams = F.flatten(F.array(*[_substrings(low, n) for n in range(1, GRAM + 1)]))
    return names.select("key", F.explode(F.array_distinct(F.filter(grams, lambda g: F.length(g) > 0))).alias("gram"))


def match_terms(terms: DataFrame, names: DataFrame) -> DataFrame:
    """``search_id, key`` for every name matching a term.

    ``terms`` has ``search_id, term``; ``names`` has ``key, name``.
    """
    prepared = prepare_terms(terms)
    named = names.select("key", "name")
    literal = prepared.where(F.length("probe") > 0)
    candidates = literal.join(gram_index(named), literal["probe"] == F.col("gram")).select(
        "search_id", "pattern", "key"
    )
    by_gram = candidates.join(named, "key").where(F.like(F.lower(F.col("name")), F.col("pattern")))
    wild = prepared.where(F.length("probe") == 0)
    lengths, _ = bounded_broadcast(wild.select("min_len").distinct())
    by_length = (
        named.join(lengths, F.length(F.col("name")) >= F.col("min_len"))
        .select("min_len", "key")
        .join(wild.select("search_id", "min_len"), "min_len")
    )
    return by_gram.select("search_id", "key").unionByName(by_length.select("search_id", "key"))
