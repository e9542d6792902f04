"""Fingerprints of texts as hash trees over sections and paragraphs: equal roots mean equal texts, differing branches locate edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION = r"\n(?=[ \t]*\n|#{1,6} )"  # before a blank line or a heading
PHRASE = r"(?<=[\p{P}|]\s)"  # after a punctuation mark and white space


def hash_tree(text: Column) -> Column:
    """The tree of a text: root, sections (hash and number of paragraphs), paragraphs and phrases.

    A paragraph is a line; its hash is that of its characters. A section's hash is
    that of its paragraphs' hashes, and the root's that of the sections' hashes.
    ``phrases`` has a 32-bit code for each stretch between punctuation marks, by which
    texts that share part of a paragraph are still alike. Null counts as an empty text.
    """
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION), lambda s: F.transform(F.split(s, "\n"), lambda p: F.struct(
        F.md5(p).alias("hash"), F.transform(F.filter(F.split(p, PHRASE), lambda x: x != ""), lambda x: F.hash(x)).alias("phrases"))))
    return F.transform(F.array(sections), lambda tree: F.struct(
        F.transform(tree, lambda s: F.struct(F.md5(F.array_join(s["hash"], "")).alias("hash"), F.size(s).alias("size"))).alias("sections"),
        F.transform(F.flatten(tree), lambda p: p["hash"]).alias("paragraphs"),
        F.flatten(F.transform(F.flatten(tree), lambda p: p["phrases"])).alias("phrases")))[0]


def fingerprint(tree: Column) -> Column:
    """The root as text; equal for equal texts alone."""
    return F.md5(F.array_join(tree["sections"]["hash"], ""))


def likeness(a: Column, b: Column) -> Column:
    """Share, from 0 to 1, of the distinct phrases of two trees that both have; the roots count as one more phrase."""
    same = F.when(fingerprint(a) == fingerprint(b), 1).otherwise(0)
    common = F.size(F.array_intersect(a["phrases"], b["phrases"])) + same
    return 2.0 * common / (F.size(F.array_distinct(a["phrases"])) + F.size(F.array_distinct(b["phrases"])) + 2)


def equal_run(a: Column, b: Column) -> Column:
    """Number of leading elements that two arrays have in common."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(at > 0, at - 1).otherwise(F.size(a)).cast("int")


def equal_paragraphs(a: Column, b: Column) -> Column:
    """Number of leading paragraphs that two trees have in common: those of equal sections, then those of the first that differs."""
    sections = equal_run(a["sections"]["hash"], b["sections"]["hash"])
    before = F.aggregate(F.slice(a["sections"]["size"], F.lit(1), sections), F.lit(0), lambda n, size: n + size)
    own, other = (F.slice(t["paragraphs"], before + 1, F.coalesce(F.get(t["sections"]["size"], sections), F.lit(0))) for t in (a, b))
    return before + equal_run(own, other)


def reverse(tree: Column) -> Column:
    return F.struct(F.reverse(tree["sections"]).alias("sections"), F.reverse(tree["paragraphs"]).alias("paragraphs"))


def with_changes(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """``pairs`` of trees in columns ``old`` and ``new``, with what became of the old text.

    Adds ``likeness`` and ``first_changed``, ``last_changed`` and ``last_new``: the numbers (from 0) of the
    first paragraph that differs, of the old text's last one and of the new text's last one. Between them lie all edits; a
    last number below the first means that nothing was taken out, or put in. Equal texts have nulls.
    """
    a, b = F.col(old), F.col(new)
    end = F.least(equal_paragraphs(reverse(a), reverse(b)), F.least(F.size(a["paragraphs"]), F.size(b["paragraphs"])) - F.col("_start"))
    changed = fingerprint(a) != fingerprint(b)
    return pairs.withColumn("likeness", likeness(a, b)).withColumn("_start", equal_paragraphs(a, b)).withColumn("_end", end) \
                .withColumn("first_changed", F.when(changed, F.col("_start"))) \
                .withColumn("last_changed", F.when(changed, F.size(a["paragraphs"]) - F.col("_end") - 1)) \
                .withColumn("last_new", F.when(changed, F.size(b["paragraphs"]) - F.col("_end") - 1)).drop("_start", "_end")
