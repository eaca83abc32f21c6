"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units after a
number become typed placeholders. Windows of five template words are joined by
hash. A question is found in a document that holds most of its windows, provided
that its values are replaced consistently: each name or number of the question
stands for one value, in the whole document or at one place of it. A passage in
capitals or title case says nothing about names, so texts are also compared in
small letters, names included. Questions shorter than a window, or made up mostly of
numbers, say too little as templates and are looked for word by word. In scripts
without spaces each character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilldemand.llm.quality_rules import bind
from skilldemand.llm.stages import split_likely, stored
from skilldemand.operators.joins import bounded_broadcast

WINDOW = 5
# Windows with fewer literal words say too little to be compared.
MIN_LITERAL = 3
SHARE = 0.8
# Questions shorter than a window stand in ordinary texts by chance, unless they have this many words and letters.
SHORTEST_WORDS = 3
SHORTEST_LETTERS = 12
# Most benchmark windows that are broadcast; beyond it the windows are shuffled.
MAX_BROADCAST_WINDOWS = 200_000

# What stands for a replaced word in a template; other words are hashes.
NUMBER, NAME, UNIT = 0, 1, 2
# Units of measure and currencies that may follow a number.
UNITS = [
    *("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "kb", "mb", "gb", "tb"),
    *("meter", "meters", "metres", "miles", "feet", "inches", "grams", "kilograms", "pounds", "ounces", "liters"),
    *("litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents"),
]


def template_words(words: Column) -> Column:
    """Each word as the template has it: a placeholder, or a hash of the word."""

    def is_number(word: Column) -> Column:
        return (word >= "0") & (word < ":")  # the first character is a digit

    def typed(word: Column, i: Column) -> Column:
        unit = word.isin(UNITS) & F.coalesce(is_number(F.get(words, i - 1)), F.lit(False))
        plain = F.when(unit, UNIT).otherwise(F.xxhash64(word))
        first = F.left(word, F.lit(1))
        name = (word >= "A") & (F.lower(first) != first)
        return F.when((word >= "a") & (word < "{"), plain).when(is_number(word), NUMBER).when(name, NAME).otherwise(plain)

    return F.transform(words, typed)


# Thai, Lao, Burmese, Khmer, Japanese and Chinese. The range around them is looked for first, since it is read faster.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF])"
_AROUND = r"[\u0E00-\uFAFF]"


def split_words(text: Column) -> Column:
    """The runs of letters, their marks and digits; a number with decimals or thousands is one of them."""
    text = F.when(text.rlike(_AROUND), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1"), r"[^\p{L}\p{M}\p{N}]+"), "")


def window_keys(template: Column, width: int = WINDOW) -> Column:
    """A hash of each window of ``width`` template words, by its first word."""
    starts = F.slice(template, F.lit(1), F.greatest(F.size(template) - (width - 1), F.lit(0)))
    following = [lambda i, step=step: F.get(template, i + step) for step in range(1, width)]
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[word(i) for word in following]))


def keys(text: Column) -> Column:
    """The keys of all windows of a text, as written and in small letters."""

    def both(words: Column) -> Column:
        forms = (words, F.transform(words, F.lower))
        return F.concat(*[bind(template_words(form), lambda template: window_keys(template)) for form in forms])

    return bind(split_words(text), both)


def windows(text: Column) -> Column:
    """The windows of a text with enough literal words: ``key``, ``said`` (the words themselves) and ``at``, its place."""

    def described(words: Column, template: Column) -> Column:
        def window(key: Column, i: Column) -> Column:
            literal = F.size(F.filter(F.slice(template, i + 1, F.lit(WINDOW)), lambda word: ~word.between(NUMBER, UNIT)))
            said = F.array_join(F.slice(words, i + 1, F.lit(WINDOW)), " ")
            return F.struct(key.alias("key"), said.alias("said"), i.alias("at"), literal.alias("literal"))

        return F.filter(F.transform(window_keys(template), window), lambda x: x["literal"] >= MIN_LITERAL)

    return bind(split_words(text), lambda words: bind(template_words(words), lambda template: described(words, template)))


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` of documents and the items shorter than a window whose words they hold in a row."""
    items = benchmark.select("item_id", split_words(F.lower("text")).alias("words"))
    long_enough = F.char_length(F.array_join("words", "")) >= SHORTEST_LETTERS
    items = items.where(F.size("words").between(SHORTEST_WORDS, WINDOW - 1) & long_enough)
    sizes = sorted(row[0] for row in items.select(F.size("words")).distinct().collect())
    if not sizes:
        return docs.select("doc_id").join(items.select("item_id"), F.lit(False))
    key = F.coalesce(*[F.when(F.size("words") == n, F.get(window_keys(F.col("words"), n), F.lit(0))) for n in sizes])
    items, _ = bounded_broadcast(items.select("item_id", key.alias("key")), MAX_BROADCAST_WINDOWS)
    phrases = bind(split_words(F.lower("text")), lambda words: F.concat(*[window_keys(words, n) for n in sizes]))
    return docs.select("doc_id", F.explode_outer(phrases).alias("key")).join(items, "key").select("doc_id", "item_id").distinct()


def fits_template(text: Column) -> Column:
    """Whether at least half of an item's windows have enough literal words."""
    return F.size(windows(text)) * 2 > F.size(split_words(text)) - WINDOW


def verbatim_leaks(docs: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """``doc_id``, ``item_id`` and the ``share`` of the item's windows that the document holds word for word."""
    items = items.select("item_id", F.array_distinct(window_keys(split_words(F.lower("text")))).alias("keys"))
    items, _ = bounded_broadcast(items.select("item_id", F.size("keys").alias("total"), F.explode("keys").alias("key")), MAX_BROADCAST_WINDOWS)
    found = docs.select("doc_id", F.explode_outer(window_keys(split_words(F.lower("text")))).alias("key")).join(items, "key")
    found = found.groupBy("doc_id", "item_id").agg((F.count_distinct("key") / F.first("total")).alias("share"))
    return found.where(F.col("share") >= share)


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` of documents and the benchmark items they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item is held by a document with at least ``share`` of its
    different windows, if these are verbatim or at most one in five of the
    replaced values stands for several values. This is judged over the whole
    document and at each place by itself, so that several versions of an item
    don't hide each other. Items shorter than a window are held by documents with
    all their words in a row, in capitals or not, but items of one or two words or under
    12 letters are not looked for. Items made up mostly of numbers are held by documents with
    ``share`` of their windows word for word. Also returns ``share``,
    ``verbatim`` (the share of windows found without any replacement) and
    ``replaced`` (how many of the item's values differ in the document). Rows
    with a null id or text are never found.
    """
    # The outer forms of explode keep Spark from computing the arrays again in a filter below them.
    text = F.col("text")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    # Items and documents are compared as written and in small letters.
    benchmark = stored(benchmark.select("item_id", "text", fits_template(text).alias("fits")), "benchmark")
    items = benchmark.where("fits").select("item_id", F.posexplode(F.array(text, F.lower(text))).alias("form", "text"))
    items = items.select("item_id", "form", F.inline_outer(windows(text))).where("key IS NOT NULL")
    items = items.select("item_id", "form", "key", F.col("said").alias("asked"), F.col("at").alias("asked_at"))
    items = items.join(items.groupBy("item_id", "form").agg(F.count_distinct("key").alias("total")), ["item_id", "form"])
    items, _ = bounded_broadcast(items, MAX_BROADCAST_WINDOWS)

    met = docs.select("doc_id", F.explode_outer(keys(text)).alias("key")).join(items.select("item_id", "form", "key", "total"), "key")
    met = met.groupBy("doc_id", "item_id", "form").agg((F.count_distinct("key") / F.first("total")).alias("share"))
    met = stored(met.where(F.col("share") >= share), "template-matches")

    few, _ = split_likely(docs, met)
    few = few.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    few = few.select("doc_id", F.explode(F.array(text, F.lower(text))).alias("text")).select("doc_id", F.inline_outer(windows(text)))
    pairs = F.arrays_zip(F.split("asked", " ").alias("asked"), F.split("said", " ").alias("said"))
    pairs = F.filter(pairs, lambda pair: pair["asked"] != pair["said"])
    # Windows of one occurrence lie about as far apart as in the item. Places overlap by half; null is the whole document.
    place = F.floor((F.col("at") - F.col("asked_at")) / F.greatest(F.floor(F.col("total") / 4), F.lit(1)))
    found = few.join(items, "key").withColumn("place", F.explode(F.array(place, place + 1, F.lit(None).cast("long"))))
    found = found.groupBy("doc_id", "item_id", "form", "place").agg(
        (F.count_distinct("key") / F.first("total")).alias("here"),
        (F.count_distinct(F.when(F.col("asked") == F.col("said"), F.col("key"))) / F.first("total")).alias("verbatim"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    found = found.where(F.col("here") >= share).join(met, ["doc_id", "item_id", "form"])
    found = found.withColumn("replaced", F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["asked"]))))
    consistent = (F.size("pairs") - F.col("replaced")) * 5 <= F.col("replaced")
    found = found.where((F.col("verbatim") >= share) | consistent)
    best = F.max(F.struct("share", "verbatim", (-F.col("replaced")).alias("kept"))).alias("best")
    found = found.groupBy("doc_id", "item_id").agg(best)
    found = found.select("doc_id", "item_id", "best.share", "best.verbatim", (-F.col("best.kept")).alias("replaced"))
    whole = [F.lit(1.0).alias("share"), F.lit(1.0).alias("verbatim"), F.lit(0).alias("replaced")]
    found = found.unionByName(short_leaks(docs, benchmark).select("doc_id", "item_id", *whole))
    plain = benchmark.where(~F.col("fits") & (F.size(split_words(text)) >= WINDOW))
    if plain.isEmpty():
        return found
    plain = verbatim_leaks(docs, plain, share).select("doc_id", "item_id", "share", F.col("share").alias("verbatim"), F.lit(0).alias("replaced"))
    return found.unionByName(plain)


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without ``doc_id`` or text stay."""
    found = leaks(docs, benchmark, share).select("doc_id").distinct()
    few, rest = split_likely(docs, found)
    return few.join(found, "doc_id", "left_anti").select(docs.columns).unionByName(rest)
