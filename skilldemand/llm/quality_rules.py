"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over one text, so the filter runs inside
the scan, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SHORT_WORD = 4

# Frequent function words of English, German, French and Spanish. Texts in other
# languages are known by short words of their own that come back (see measures).
STOP_WORDS = [
    *("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that"),
    *("the", "this", "to", "was", "with"),
    *("als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht"),
    *("sich", "und", "von", "zu"),
    *("au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui"),
    *("sur", "un", "une"),
    *("al", "con", "del", "el", "es", "la", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y"),
]


class Rule(NamedTuple):
    """A text is kept if the measure lies between the bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbol_share", None, 0.05),
    Rule("stop_word_share", 0.05, None),
    Rule("duplicate_line_share", None, 0.5),
]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once per row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice in the text.

    Window hashes are sorted with their positions packed into the low bits, so
    that equal windows become neighbours.
    """

    def marked(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + F.lit(1.0))).cast("int")
        high = F.call_function("shiftleft", F.lit(-1).cast("long"), bits)
        packed = F.transform(hashes, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long")))
        order = F.transform(F.sort_array(packed), lambda x: x.bitwiseAND(F.bitwise_not(high)).cast("int"))

        def twice(order: Column) -> Column:
            def same(at: Column, other: Column) -> Column:
                return F.coalesce(F.get(hashes, at) == F.get(hashes, F.get(order, other)), F.lit(False))

            return F.sort_array(F.filter(order, lambda at, i: same(at, i - 1) | same(at, i + 1)))

        return bind(order, twice)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + F.least(step, F.lit(WINDOW)))

    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashes = F.transform(first, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return bind(bind(hashes, marked), covered)


def function_words(words: Column) -> Column:
    """How many words are function words, in capitals or not.

    These are the listed ones or, if there are more of them, short words that the text
    has used before; every language has such words, and lists of keywords have few.
    """

    def counted(words: Column) -> Column:
        short = F.filter(words, lambda word: (F.char_length(word) <= SHORT_WORD) & (word >= "a"))
        again = bind(short, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return F.greatest(F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))), again)

    return bind(F.transform(words, F.lower), counted)


def measures(text: Column) -> Column:
    """A struct of the counts of one text."""
    no_symbols = F.char_length(F.regexp_replace(text, SYMBOLS, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - no_symbols).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            function_words(words).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return bind(words_of(text), counts)


def compiled(rules: list[Rule], count: Callable[[str], Column]) -> Column:
    """The table of thresholds as one condition."""
    ratio = {
        "mean_word_chars": count("word_chars") / count("n_words"),
        "symbol_share": count("n_symbols") / count("word_chars"),
        "stop_word_share": count("n_stop_words") / count("n_words"),
        "duplicate_line_share": count("n_dup_lines") / count("n_lines"),
    }
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & (ratio[rule.measure] >= rule.least)
        if rule.most is not None:
            passed = passed & (ratio[rule.measure] <= rule.most)
    return passed


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add the struct ``quality`` to ``docs`` (any columns, with ``text``).

    It holds the counts, ``base_failed`` (fewer than 50 words, or more than half
    of the words in repeated windows of three) and ``kept`` (the base rules and
    all thresholds hold). A null text counts as empty, which fails. An input
    column named ``quality`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def verdict(found: Column) -> Column:
        count = found.getField
        repeated = count("n_repeat_words") * 100 > count("n_words") * MAX_REPEATED_PERCENT
        failed = (count("n_words") < MIN_WORDS) | repeated
        kept = ~failed & compiled(RULES if rules is None else rules, count)
        return found.withField("base_failed", failed).withField("kept", F.coalesce(kept, F.lit(False)))

    return docs.withColumn("quality", bind(measures(text), verdict))
