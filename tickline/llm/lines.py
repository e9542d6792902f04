"""Removal of lines that repeat, exactly or within a few edits, across all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import broadcast_if_small, read_table, write_table

DOCUMENT = ["doc", "text_hash"]


def segment_bounds(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment i when a line is cut into edits + 1 nearly equal ones."""
    n = edits + 1
    size, longer = F.floor(length / n), length % n  # the last ``longer`` segments have one character more
    return i * size + F.greatest(F.lit(0), i - (n - longer)), size + (F.lit(i) >= n - longer).cast("int")


def segment_key(line: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(i), F.substring(line, (start + 1).cast("int"), size.cast("int")))


def index_keys(edits: int) -> Column:
    """Keys of a line's own segments."""
    line, length = F.col("line"), F.char_length("line")
    return F.array(*[segment_key(line, length, i, *segment_bounds(length, i, edits)) for i in range(edits + 1)])


def probe_keys(edits: int) -> Column:
    """Keys under which a line finds every indexed line, no longer than itself, within ``edits``.

    If two lines are that close, one of the shorter one's segments stands in the
    longer one unchanged; where it can start follows from the lengths and from
    how many edits the segments before and after it leave.
    """
    line, length, keys = F.col("line"), F.char_length("line"), []
    for shorter in range(edits + 1):
        own = length - shorter
        for i in range(edits + 1):
            start, size = segment_bounds(own, i, edits)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(segment_key(line, own, i, start + shift, size))
    return F.array_distinct(F.array(*keys))


def near_repeats(lines: DataFrame, edits: int) -> DataFrame:
    """Ids of lines within ``edits`` of a different line with an earlier place; ``lines`` holds id, place and line."""
    short = F.col("id.first")
    index = lines.select(short.alias("a"), F.explode(index_keys(edits)).alias("key")).distinct()
    probes = lines.select(short.alias("b"), F.explode(probe_keys(edits)).alias("key")).distinct()
    pairs = write_table(index.join(probes, "key").where("a != b").select("a", "b").distinct(), "line-pairs")
    wanted = write_table(pairs.select("a").union(pairs.select("b")).distinct(), "line-ids")
    texts = write_table(lines.join(broadcast_if_small(wanted), short == F.col("a"), "left_semi")
                             .groupBy("id").agg(F.min(F.struct("place", "line")).alias("earliest")).select("id", "earliest.*"), "line-texts")
    left, right = (texts.select(short.alias(k), F.struct("id", "place", "line").alias(f"line_{k}")) for k in "ab")
    close = pairs.join(left, "a").join(right, "b").where(F.levenshtein("line_a.line", "line_b.line", edits) >= 0)
    return close.select(F.when(F.col("line_a.place") < F.col("line_b.place"), F.col("line_b.id")).otherwise(F.col("line_a.id")).alias("id")).distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``docs`` without the lines that stand earlier already, exactly or within ``edits`` character edits.

    Earlier means a smaller doc_id, or a smaller line number in the same document.
    Lines under ``min_chars`` characters stay: they are headings, marks and blank
    lines, not content. All columns stay; n_chars, if there is one, follows the new
    text. Null and empty texts stay as they are, as do documents that lose every
    line (their text becomes empty). Rows that repeat an id and its text count as
    one document, and all of them stay.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("doc"),
                        F.xxhash64("text").alias("text_hash"), F.col("text").alias("own_text"))
    lines = keyed.select(*DOCUMENT, F.posexplode(F.split("own_text", "\n")).alias("at", "line")) \
                 .where(F.char_length("line") >= min_chars) \
                 .withColumn("id", F.struct(F.xxhash64("line").alias("first"), F.xxhash64(F.lit("again"), "line").alias("second"))) \
                 .withColumn("place", F.struct(*DOCUMENT, "at"))
    near = near_repeats(lines, edits).withColumn("near", F.lit(True))
    judged = lines.groupBy("id").agg(F.min("place").alias("first_place")).join(near, "id", "left")
    gone = lines.select("id", "place").join(judged, "id").where(F.col("near") | (F.col("place") != F.col("first_place"))) \
                .select("place.*").groupBy(*DOCUMENT).agg(F.collect_set("at").alias("gone"))  # at most the lines of one document
    gone = broadcast_if_small(write_table(gone, "repeated-lines"), weight=F.size("gone"))
    kept = F.filter(F.split("own_text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("own_text")).otherwise(F.array_join(kept, "\n"))
    new = {"text": F.col("new_text")} | ({"n_chars": F.char_length("new_text").cast("bigint")} if "n_chars" in docs.columns else {})
    return keyed.join(gone, DOCUMENT, "left").select("row", text.alias("new_text")) \
                .select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's id and its text without repeated lines."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
