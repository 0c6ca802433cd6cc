"""Removal of personal data: fixed patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each distinct value is a protected entity.  The words of the texts that hold it
are clues: the corpus tells how much a clue reveals, as the pointwise mutual
information of word and value against the information of the value itself.
Clues above the disclosure threshold are generalised, and those that all but
name the value are removed, wherever they stand in the text.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, make_room

#: Java patterns of each kind.  They match what the plain patterns in the
#: comments match, but never try a start or a length twice, so that long runs
#: of letters or digits take linear time.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text holds no match; it saves running the pattern.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: Different texts in which a clue must stand with the same value.  Copies of a
#: text prove nothing more.
MIN_TEXTS = 3
#: Bits that a clue must reveal at least, and the shares of the value's own
#: information from which a clue is generalised or removed.
MIN_BITS, GENERALISE_AT, REMOVE_AT = 6.0, 0.6, 0.9

#: A phone number may hold an address, and either may touch an e-mail.
MASKING_ORDER = ("phone", "email", "ip", "card")

_PIECE = 512


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def weigh(total: Column, k: Column) -> Column:
        d = F.substring(backwards, k + 1, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weigh) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Does a match of the kind's pattern hold such a value?"""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), _luhn(digits))
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _before(sizes: Column) -> Column:
    """For each size, the sum of those before it.

    Sums run within pieces and then over the pieces, so that an array with very
    many elements is not copied once for each of them.
    """
    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))

    def join(pieces: Column) -> Column:
        offsets = F.slice(sums(F.transform(pieces, lambda p: F.element_at(p, -1))), 1, F.size(pieces))
        return F.flatten(F.zip_with(pieces, offsets, lambda p, o: F.transform(F.slice(p, 1, F.size(p) - 1), lambda x: x + o)))

    return _let(sizes, lambda all_sizes: _let(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_sizes) - 1, F.lit(0)), F.lit(_PIECE)),
                    lambda k: sums(F.slice(all_sizes, k + 1, _PIECE))), join))


def located(kind: str, text: Column, pattern: Column) -> Column:
    """Every match, left to right: ``array<struct<kind, start, end, value>>``.

    Positions count code points and the end is exclusive.
    """
    def rows(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        n = F.size(gaps) - 1
        return F.zip_with(F.slice(gaps, F.lit(1), n), found, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value")))

    def place(matches: Column) -> Column:
        return F.zip_with(matches, _before(F.transform(matches, lambda m: m["gap"] + F.length(m["value"]))), lambda m, at: F.struct(
            F.lit(kind).alias("kind"), (at + m["gap"]).alias("start"), (at + m["gap"] + F.length(m["value"])).alias("end"),
            m["value"].alias("value")))

    return _let(_let(F.split(text, pattern, -1), rows), place)


SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def base_spans(text: Column) -> Column:
    """The valid matches of all kinds, by kind in the order of ``PATTERNS``, then by position."""
    none = F.array().cast(SPANS)

    def spans(kind: str) -> Column:
        need = text.contains(NEEDS[kind]) if NEEDS[kind] else F.lit(True)
        matched = need & text.rlike(PATTERNS[kind])
        valid = F.filter(located(kind, text, F.lit(PATTERNS[kind])), lambda m: is_valid(kind, m["value"]))
        return F.when(matched, valid.cast(SPANS)).otherwise(none)

    return F.concat(*(spans(kind) for kind in PATTERNS))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2)


def revealing_terms(work: Workspace, documents: DataFrame, marked: DataFrame) -> DataFrame:
    """Per document, the clues that say too much: ``doc_id``, ``generalise`` and ``remove``.

    ``marked`` holds ``doc_id`` and ``spans``.  A clue is a word of three or more
    letters or digits anywhere in the text, outside the values themselves.  Each
    distinct text counts once, however many copies it has.
    """
    texts = work.save(documents.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("content")))
    first = texts.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    total = float(max(1, texts.agg(F.count_distinct("content")).first()[0]))
    copies = work.save(texts.join(first.where("n > 1"), "content").where("doc_id <> first").select("doc_id").distinct())
    most = total / 2 ** MIN_BITS  # what stands in more texts cannot share MIN_BITS with anything

    values = work.save(marked.where("doc_id is not null").select("doc_id", F.explode("spans").alias("m"))
                       .select("doc_id", F.xxhash64("m.kind", F.lower("m.value")).alias("value")).distinct())
    single = values.join(copies, "doc_id", "left_anti")
    value_count = work.save(single.groupBy("value").agg(F.count("*").alias("with_value"))
                            .where(F.col("with_value").between(MIN_TEXTS, most)))
    told = work.save(single.join(value_count, "value").select("doc_id", "value"))
    term_count = work.save(documents.where("doc_id is not null").select("doc_id", "text").join(copies, "doc_id", "left_anti")
                           .select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                           .groupBy("term").agg(F.count("*").alias("with_term")).where(F.col("with_term").between(MIN_TEXTS, most)))
    rest = work.save(documents.select("doc_id", "text").join(told.select("doc_id").distinct(), "doc_id", "left_semi"))
    for kind in MASKING_ORDER:
        rest = rest.withColumn("text", _masked(kind, F.col("text"), " "))
    clues = work.save(rest).select("doc_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("term")) \
        .distinct().join(term_count.select("term"), "term")
    pairs = work.save(clues.join(told, "doc_id").groupBy("value", "term").agg(F.count("*").alias("together"))
                      .where(F.col("together") >= MIN_TEXTS))
    bits = F.log2(total * F.col("together") / (F.col("with_value") * F.col("with_term")))
    share = bits / F.log2(total / F.col("with_value"))
    found = work.save(pairs.join(value_count, "value").join(term_count, "term")
                      .withColumn("share", share).where((bits >= MIN_BITS) & (F.col("share") >= GENERALISE_AT))
                      .groupBy("value").agg(F.collect_set(F.when(F.col("share") < REMOVE_AT, F.col("term"))).alias("generalise"),
                                            F.collect_set(F.when(F.col("share") >= REMOVE_AT, F.col("term"))).alias("remove")))
    return work.save(values.join(found, "value").groupBy("doc_id").agg(
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("generalise", "remove"))))


def _any_of(terms: Column) -> Column:
    """A pattern for whole words, which hold letters and digits only."""
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def _masked(kind: str, text: Column, label: str) -> Column:
    """The text with each valid match replaced by ``label``."""
    def rebuild(gaps: Column) -> Column:
        shown = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)),
                            lambda v: F.when(is_valid(kind, v), F.lit(label)).otherwise(v))
        return F.array_join(F.flatten(F.zip_with(gaps, shown, lambda g, v: F.array(g, F.coalesce(v, F.lit(""))))), "")
    return F.when(text.rlike(PATTERNS[kind]), _let(F.split(text, F.lit(PATTERNS[kind]), -1), rebuild)).otherwise(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``found``: the spans of personal data and the sanitised text.

    ``found.spans`` lists the pattern matches by kind and position, then the
    revealing terms, of kind ``term``.  ``found.text`` shows the kind in place
    of a match, ``[TERM]`` for a generalised term, and nothing for a removed
    one.  A null text has no spans and stays null.  Rows without an id take no
    part in the estimates of terms.  A column named ``found`` is replaced.
    """
    work = Workspace(documents.sparkSession, "personal_data")
    marked = work.save(documents.select("doc_id", base_spans(F.coalesce("text", F.lit(""))).alias("spans"))
                       .where(F.size("spans") > 0))
    terms = revealing_terms(work, documents, marked)
    rows = documents.drop("found").select(F.struct("*").alias("row"))
    rows = rows.join(terms, F.col("row.doc_id") == F.col("doc_id"), "left").drop("doc_id")
    text, named = F.coalesce("row.text", F.lit("")), F.concat("generalise", "remove")
    more = F.when(F.size(named) > 0, located("term", text, _any_of(named)).cast(SPANS)).otherwise(F.array().cast(SPANS))
    rows = rows.withColumn("spans", F.concat(base_spans(text), more)).withColumn("clean", F.col("row.text"))
    for kind in MASKING_ORDER:
        rows = rows.withColumn("clean", F.when(F.size("spans") > 0, _masked(kind, F.col("clean"), f"[{kind.upper()}]")).otherwise(F.col("clean")))
    for terms_of, shown in (("generalise", "[TERM]"), ("remove", "")):
        rows = rows.withColumn("clean", F.when(F.size(terms_of) > 0, F.regexp_replace(
            "clean", _any_of(F.col(terms_of)), F.lit(shown))).otherwise(F.col("clean")))
    return rows.select("row.*", F.struct("spans", F.col("clean").alias("text")).alias("found"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of matches by kind, a digest of their places, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    spans = F.col("found.spans")
    base = F.filter(spans, lambda s: s["kind"] != "term")

    def joined(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data masked in their texts.

    ``n_chars``, where there is one, follows the new text.
    """
    moved, own = make_room(documents, "found")
    new = {"text": F.col("found.text"), "n_chars": F.length("found.text").cast(dict(documents.dtypes).get("n_chars", "int"))}
    return find_personal_data(moved).select(*(new[c].alias(c) if c in new else column for c, column in own.items()))
