"""Group texts that resemble each other, directly or through others.

The resemblance of two texts is the share of their runs of three words that both hold. Texts
meet under keys made of the smallest hashes of their runs, which near copies
are likely to share. Under each key, every text is compared with one other, the key's hub,
never with all of them. As long as that finds new links, it is repeated
with other hubs for the keys whose texts are still in different groups. So a group of any size
costs a few comparisons per text and key, and copies of copies join the group of the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilldemand.operators.components import components
from skilldemand.operators.joins import bounded_broadcast
from skilldemand.session import staged

WORDS_PER_RUN = 3
# Two texts that share 0.8 of their runs have a band in common with a probability of
# 0.9998. Keys of two bands keep apart texts that only end alike.
BANDS = 16
BAND_SIZE = 4
# Runs of this many hubs at most are broadcast, about 2 kB each.
MAX_HUBS = 20_000


def words(text: Column) -> Column:
    """The lower-cased pieces of a text between white space; empty for a null or blank one."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)[\s\x1c-\x1f]+")
    return F.filter(pieces, lambda word: word != "")


def _runs(pieces: Column) -> Column:
    """Hashes of the distinct runs of consecutive words; a shorter text is a single run."""
    last = F.greatest(F.size(pieces) - WORDS_PER_RUN, F.lit(0))
    run = lambda at: F.xxhash64(F.slice(pieces, at + 1, WORDS_PER_RUN))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), run))


def _keys(runs: DataFrame) -> DataFrame:
    """``doc, key``: one key for each band of smallest hashes, and one for each two bands in a row.

    The smallest hashes are taken as aggregates over rows, which Spark compiles; functions over lists are not compiled.
    """
    each = runs.select("doc", F.explode("runs").alias("run"))
    lowest = F.array(*[F.min(F.xxhash64("run", F.lit(seed))) for seed in range(1, BANDS * BAND_SIZE + 1)])
    hashes = each.groupBy("doc").agg(lowest.alias("lowest"))
    starts = F.sequence(F.lit(1), F.lit(BANDS * BAND_SIZE), F.lit(BAND_SIZE))

    def of_bands(hashes: Column) -> Column:
        single = F.transform(starts, lambda at: F.xxhash64(at, F.slice(hashes, at, BAND_SIZE)))
        return F.concat(single, F.transform(starts, lambda at: F.xxhash64(at, F.slice(hashes, at, 2 * BAND_SIZE))))

    # Through an array of one element, so that the hashes are put together once and not for each band.
    whole = F.array(F.concat("lowest", F.slice("lowest", 1, BAND_SIZE)))
    return hashes.select("doc", F.explode(F.flatten(F.transform(whole, of_bands))).alias("key"))


def _links(members: DataFrame, runs: DataFrame, attempt: int, resemblance: float) -> tuple[DataFrame, DataFrame]:
    """``doc, hub`` for texts that resemble the hub of one of their keys and aren't in its group yet.

    Also the ``key`` of all that are still open, with texts in different groups.

    ``members`` has ``key, doc, group``, ``runs`` has ``doc, runs``.
    """
    hub = F.min_by(F.struct(F.col("doc").alias("hub"), F.col("group").alias("hub_group")), F.xxhash64("doc", "key", F.lit(attempt)))
    hubs = members.groupBy("key").agg(hub.alias("hub"), F.min("group").alias("low"), F.max("group").alias("high"))
    hubs = staged(hubs.where("low < high").select("key", "hub.*"), "hubs")
    pairs = members.join(bounded_broadcast(hubs)[0], "key").where(F.col("group") != F.col("hub_group"))
    pairs = staged(pairs.select("doc", "hub").distinct(), "pairs")
    of_hubs = runs.join(pairs.select(F.col("hub").alias("doc")).distinct(), "doc", "left_semi")
    of_hubs = staged(of_hubs.select(F.col("doc").alias("hub"), F.col("runs").alias("hub_runs")), "hub-runs")
    met = pairs.join(runs, "doc").join(bounded_broadcast(of_hubs, MAX_HUBS)[0], "hub")
    both = F.size(F.array_intersect("runs", "hub_runs"))
    either = F.size("runs") + F.size("hub_runs") - both
    return staged(met.where(both >= resemblance * either).select("doc", "hub"), "links"), hubs.select("key")


def near_copies(texts: DataFrame, resemblance: float = 0.6) -> DataFrame:
    """``id, group_id`` for each id of ``texts`` (``id, text``): the smallest id of its group.

    Only texts that resemble each other by ``resemblance`` or more are linked. Of the pairs well above it, few
    are missed. Null and blank texts stand alone, rows without an id are left out, and of an id
    with several texts one counts.
    """
    pieces = words(F.col("text"))
    text = F.when(F.size(pieces) > 0, F.struct(F.xxhash64(pieces).alias("a"), F.xxhash64(pieces, F.lit(1)).alias("b")))
    read = texts.where("id IS NOT NULL").select("id", text.alias("same"), pieces.alias("words"))
    ids = staged(read.groupBy("id").agg(F.min("same").alias("same")), "text-ids")
    firsts = staged(ids.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("doc")), "distinct-texts")
    kept = read.join(firsts.withColumnRenamed("doc", "id"), ["id", "same"], "left_semi").dropDuplicates(["id"])
    runs = staged(kept.select(F.col("id").alias("doc"), _runs(F.col("words")).alias("runs")), "runs")
    keys = staged(_keys(runs), "keys")

    links, still_open = _links(keys.withColumn("group", F.col("doc")), runs, 0, resemblance)
    groups = links
    attempt = 0
    while not links.isEmpty():
        attempt += 1
        groups = components(groups.toDF("doc", "hub").unionByName(links))
        # Groups only grow, so a key whose texts are all in one group is done.
        keys = staged(keys.join(still_open, "key", "left_semi"), "keys")
        members = keys.join(groups.toDF("doc", "root"), "doc", "left")
        members = staged(members.select("key", "doc", F.coalesce("root", "doc").alias("group")), "members")
        links, still_open = _links(members, runs, attempt, resemblance)
    groups = firsts.join(groups.toDF("doc", "root"), "doc", "left").select("same", F.coalesce("root", "doc").alias("group_id"))
    return ids.join(bounded_broadcast(groups)[0], "same", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
