"""Shred raw postings into typed columns, validate them and unnest their parts.

A posting is ``{"id": ..., "attributes": {"posted_at": ..., "competencies": [
{"name", "sfia_level", "skills": [...], "summary", "relevance"}]}}``, but any
part may be missing or of the wrong type. One narrow projection parses each
document once and derives everything the later operators need; the only
shuffle here is the removal of repeated reads of the same line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilldemand.functions import text
from skilldemand.functions import variant as V

STATUSES = ("ok", "not_object", "no_id", "no_skills", "malformed")

# Leading JSON whitespace then an opening brace: the text is a JSON object.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"


# What is read of each competency item. A list or object is left out of a column of another type,
# and only a JSON string can be read as binary, which tells "5" from 5 without a look at types.
_SKILLS = "array<struct<name:{0},skills:array<{0}>>>"
_TEXTS = "array<struct<sfia_level:string,summary:string,relevance:string>>"
_STRINGS = "array<struct<sfia_level:{0},skills:array<struct<name:{0}>>>>"
_VALUES = "array<struct<name:variant,skills:variant,sfia_level:variant,summary:variant,relevance:variant>>"


def _is_named(item: Column) -> Column:
    return F.coalesce(F.length(item["name"]), F.lit(0)) > 0


def _is_bad(item: Column) -> Column:
    """Whether the skills of a named competency are null, a number or a boolean; ``item`` has its fields as VARIANT."""
    skills = item["skills"]
    no_list = (F.coalesce(F.length(V.as_string(item["name"])), F.lit(0)) > 0) & skills.isNotNull() & V.as_array(skills).isNull()
    return no_list & (V.is_json_null(skills) | V.is_number(skills) | V.is_boolean(skills))


def _is_truthy(value: Column, string: Column) -> Column:
    """:func:`V.is_truthy` of a value given as text; ``string`` is the same if it is a JSON string, else NULL."""
    is_empty = value.isin("false", "[]", "{}") | F.coalesce(value.try_cast("double") == 0, F.lit(False))
    return F.coalesce(F.when(string.isNotNull(), F.length(string) > 0).otherwise(~is_empty), F.lit(False))


def shred_values(df: DataFrame, value: str = "v", is_obj: str = "is_obj", root: str = "$") -> DataFrame:
    """Derive id, status, skills and competencies from a parsed posting value.

    ``value`` holds the posting as VARIANT, at the path ``root``, and ``is_obj`` says whether
    it is a JSON object. Other input columns pass through. Competencies are read as
    typed lists, since a look at single VARIANT values costs many times as
    much; only rare values need one. Each list is a column of its own, so a job
    that needs just the skill keys and the status reads no more than these.
    """
    v = F.col(value)

    def attribute(name: str, kind: str) -> Column:
        inner, outer = (F.try_variant_get(v, f"{root}.{path}.{name}", kind) for path in ("attributes.attributes", "attributes"))
        return F.when(F.col("_nested"), inner).otherwise(outer)

    def items(kind: str) -> Column:
        """The competency items, their JSON strings as text; one that is no object is NULL."""
        return F.coalesce(attribute("competencies", kind.format("binary")).cast(kind.format("string")), F.array().cast(kind.format("string")))

    def as_text(field: str) -> Column:
        """A field of each item as text; infinite numbers are the only ones that JSON notation writes otherwise."""
        texts = F.col("_texts")[field]
        is_infinite = F.array_contains(texts, "Infinity") | F.array_contains(texts, "-Infinity")
        return F.when(is_infinite, F.transform(items(_VALUES), lambda c: V.as_text(c[field]))).otherwise(texts)

    def skill_texts(strings: Column, objects: Column) -> Column:
        """Skills as plain text: strings as written, objects by their name."""
        listed = F.zip_with(strings, objects["name"], lambda string, name: F.coalesce(string, name))
        return F.coalesce(F.when(F.exists(strings, lambda s: s.isNull()), F.array_compact(listed)).otherwise(strings), F.array().cast("array<string>"))

    def of_objects(**fields: Column) -> Column:
        """One struct for each item that is an object, put together from a list for each field."""
        count = F.size("_skills")
        index = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        is_object = F.transform("_skills", lambda c: c.isNotNull())
        each = F.arrays_zip(index.alias("comp_pos"), is_object.alias("is_object"), *[of.alias(name) for name, of in fields.items()])
        return F.when(F.array_contains(is_object, False), F.filter(each, lambda c: c["is_object"])).otherwise(each)

    def keys_of(skills: Column) -> Column:
        """Normalised string skills of one competency item, distinct, in order."""
        keys = F.transform(F.coalesce(skills, F.array().cast("array<string>")), text.skill_key)
        return F.array_distinct(F.filter(keys, lambda k: F.length(k) > 0))

    staged = df.withColumn("_nested", V.field(v, f"{root}.attributes.attributes").isNotNull()).withColumn("_id", V.field(v, f"{root}.id"))
    staged = staged.withColumns({"_skills": items(_SKILLS), "_texts": items(_TEXTS), "_strings": items(_STRINGS)})
    id_v = F.col("_id")
    staged = staged.withColumn("_idt", V.vtype(id_v)).withColumn("_keys", F.transform(F.col("_skills")["skills"], keys_of))
    names, levels = F.col("_skills")["name"], F.col("_texts")["sfia_level"]
    texts = {
        "skills": F.zip_with(F.col("_skills")["skills"], F.col("_strings")["skills"], skill_texts),
        "sfia_level": as_text("sfia_level"),
        "level_truthy": F.zip_with(levels, F.col("_strings")["sfia_level"], _is_truthy),
        "summary": as_text("summary"),
        "relevance": as_text("relevance"),
    }
    competencies = {
        "competencies": of_objects(name=names, skill_keys=F.col("_keys"), **texts),
        "competency_texts": of_objects(name=names, **texts),
        "competency_names": of_objects(name=names),
    }
    staged = staged.withColumns(competencies)

    idt = F.col("_idt")
    id_str = F.when(idt == "STRING", F.try_variant_get(id_v, "$", "string"))
    digits = id_str.rlike(r"^[0-9]+\z")
    id_num = F.try_variant_get(id_v, "$", "double")
    no_id = (
        id_v.isNull()
        | (idt == "VOID")
        | ((idt == "BOOLEAN") & ~F.coalesce(F.try_variant_get(id_v, "$", "boolean"), F.lit(False)))
        | ((idt == "STRING") & (id_str == ""))
        | ((idt == "STRING") & digits & (id_str.try_cast("decimal(38,0)") == 0))
        | (V.is_number(id_v) & (id_num == 0))
    )
    job_id = (
        F.when(~F.col(is_obj) | no_id, F.lit(None).cast("bigint"))
        .when(idt.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(id_v, "$", "bigint"))
        .when(digits, id_str.try_cast("bigint"))
    )
    has_no_list = F.exists("_skills", lambda c: _is_named(c) & c["skills"].isNull())
    bad_comp = F.when(has_no_list, F.exists(items(_VALUES), lambda c: F.coalesce(_is_bad(c), F.lit(False)))).otherwise(False)
    staged = staged.withColumn("job_id", job_id).withColumn("skill_keys", F.array_distinct(F.flatten("_keys")))
    status = (
        F.when(~F.col(is_obj), "not_object")
        .when(no_id, "no_id")
        .when(F.size("skill_keys") == 0, "no_skills")
        .when(F.col("job_id").isNull() | bad_comp, "malformed")
        .otherwise("ok")
    )
    return staged.withColumn("status", status).withColumn(
        "posted_at", attribute("posted_at", "binary").cast("string")
    ).drop("_nested", "_id", "_idt", "_skills", "_texts", "_strings", "_keys")


def shred_postings(lines: DataFrame) -> DataFrame:
    """Typed rows of raw posting lines: one narrow projection, no shuffle.

    Input: ``file, pos, received_at, doc``. Output adds ``job_id, status,
    skill_keys, competencies, competency_texts, competency_names, posted_at,
    doc_hash`` and drops the document. For jobs that need no more,
    ``competency_texts`` leaves out the skill keys of each competency, and
    ``competency_names`` holds only its position and name.
    A line read twice appears twice; copies of a line are identical, so the
    operators below either pick one copy by posting order or reduce with
    ``distinct`` where they report per line.
    """
    parsed = lines.select(
        "file",
        "pos",
        "received_at",
        V.parse_listed(F.col("doc")).alias("_listed"),
        F.length("doc").alias("_length"),
        F.sha2(F.col("doc"), 256).alias("doc_hash"),
        F.col("doc").rlike(_OBJECT_TEXT).alias("_looks_object"),
    ).withColumn("v", F.when(V.is_whole(F.col("_listed"), F.col("_length")), F.col("_listed")))
    parsed = parsed.withColumn("is_obj", F.col("_looks_object") & F.col("v").isNotNull())
    return shred_values(parsed, root="$[0]").drop("v", "_listed", "_length", "_looks_object", "is_obj")


def validate_postings(shredded: DataFrame) -> DataFrame:
    """``file, pos, job_id, status`` once per distinct posting line."""
    return shredded.select("file", "pos", "job_id", "status").distinct()


def only_when(condition: Column, arr: Column) -> Column:
    """The array when ``condition`` holds, else NULL (which explodes to no rows).

    Operators select rows of shredded postings this way rather than with a
    ``where`` on the status: a filter on a column derived from the parsed
    document would be pushed below the parse and re-evaluate it per use. Exploding
    a plain column brings such a filter too.
    """
    return F.when(condition, arr)


def is_ok() -> Column:
    return F.col("status") == "ok"


def posting_skills(shredded: DataFrame) -> DataFrame:
    """Distinct normalised string skills of every posting that is a JSON object."""
    return shredded.select(
        "file", "pos", "job_id", F.explode(only_when(F.col("status") != "not_object", F.col("skill_keys"))).alias("skill_key")
    ).distinct()


def posting_competencies(shredded: DataFrame) -> DataFrame:
    """One row per competency item that is an object, with its index and name."""
    return (
        shredded.select("file", "pos", "job_id", F.explode(only_when(F.size("competency_names") > 0, F.col("competency_names"))).alias("c"))
        .select(
            "file",
            "pos",
            "job_id",
            F.col("c.comp_pos").cast("int").alias("comp_pos"),
            F.col("c.name").alias("competency"),
        )
        .distinct()
    )


def named_competencies(comps: Column) -> Column:
    """Competencies with a non-empty name; of a repeated name only the last item is kept.

    Items are compared with each other only where some name is missing or repeated.
    """
    named = F.filter(comps, lambda c: F.coalesce(F.length(c["name"]), F.lit(0)) > 0)
    last = F.filter(
        named,
        lambda c: ~F.exists(named, lambda d: (d["name"] == c["name"]) & (d["comp_pos"] > c["comp_pos"])),
    )
    return F.when(F.size(distinct_names(comps)) == F.size(comps), comps).otherwise(last)


def distinct_names(comps: Column) -> Column:
    """The non-empty names of competencies, each once."""
    return F.array_except(comps["name"], F.array(F.lit(""), F.lit(None).cast("string")))


def competency_details(shredded: DataFrame) -> DataFrame:
    """Per ok posting line, each named competency's skills, level, summary and relevance."""
    return (
        shredded.select(
            "file", "pos", "received_at", "job_id",
            F.explode(only_when(is_ok(), named_competencies(F.col("competencies")))).alias("c"),
        )
        .select(
            "file",
            "pos",
            "received_at",
            "job_id",
            F.col("c.name").alias("competency"),
            F.col("c.skills").alias("skills"),
            F.col("c.skill_keys").alias("skill_keys"),
            F.col("c.sfia_level").alias("sfia_level"),
            F.col("c.level_truthy").alias("level_truthy"),
            F.col("c.summary").alias("summary"),
            F.col("c.relevance").alias("relevance"),
        )
        .distinct()
    )


ORDER_COLUMNS = ["received_at", "file", "pos"]


def posting_order() -> Column:
    """The order in which postings count: arrival time, then file and line."""
    return F.struct(*ORDER_COLUMNS)


def first_ok_postings(shredded: DataFrame, *columns: str) -> DataFrame:
    """The posting that counts for each job id: its first ok posting in posting order.

    Returns ``job_id, received_at, file, pos`` and the requested columns of
    that posting. One min-aggregate over a struct led by the order columns
    picks the winner and carries its payload, so there is no join back; its
    map-side partial aggregate keeps a job id that repeats very often from
    loading one task. Copies of a line are identical, so either may win.
    """
    cols = [c for c in columns if c not in ORDER_COLUMNS and c != "job_id"]
    candidate = F.when(is_ok(), F.struct(*ORDER_COLUMNS, *cols))
    return (
        shredded.groupBy("job_id")
        .agg(F.min(candidate).alias("w"))
        .where(F.col("w").isNotNull())
        .select("job_id", *[F.col(f"w.{c}").alias(c) for c in ORDER_COLUMNS + cols])
    )


def skill_mentions(shredded: DataFrame) -> DataFrame:
    """The mention fact table: ``job_id, skill_key`` from each job's counting posting."""
    return first_ok_postings(shredded, "skill_keys").select("job_id", F.explode("skill_keys").alias("skill_key"))


def sfia_levels(shredded: DataFrame) -> DataFrame:
    """``job_id, sfia_levels``: ``<competency>_sfia_level`` to level, truthy levels only."""
    winners = first_ok_postings(shredded, "competencies")
    return winners.select("job_id", level_map(F.col("competencies")).alias("sfia_levels"))


def level_map(comps: Column) -> Column:
    """Map of ``<name>_sfia_level`` to level text over named competencies with a truthy level.

    The fields are taken out of ``comps`` first, so that no others are read from storage.
    """
    levels = F.arrays_zip(*[comps[field].alias(field) for field in ("comp_pos", "name", "sfia_level", "level_truthy")])
    entries = F.filter(named_competencies(levels), lambda c: c["level_truthy"])
    return F.map_from_entries(
        F.transform(entries, lambda c: F.struct(F.concat(c["name"], F.lit("_sfia_level")), c["sfia_level"]))
    ).cast("map<string,string>")
