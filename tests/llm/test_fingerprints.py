import pytest
from pyspark.sql import functions as F

from tickline.llm import fingerprints

from .rows import odd_documents

OLD = "First one. Second one, long.\nplain line\n\nnew section, here\nlast line\n# Heading\nbelow it\nthe end"


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, old string, new string")
    trees = rows.select("i", fingerprints.hash_tree(F.col("old")).alias("a"), fingerprints.hash_tree(F.col("new")).alias("b"))
    return fingerprints.with_changes(trees, "a", "b").orderBy("i").collect()


def changed_lines(old, new):
    """First differing line, and the last ones of both texts, by comparing lines from either end."""
    if old == new:
        return None, None, None
    a, b = old.split("\n"), new.split("\n")
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    end = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
    end = min(end, min(len(a), len(b)) - start)
    return start, len(a) - end - 1, len(b) - end - 1


EDITS = [OLD, OLD.replace("new section", "old section"), OLD + "\nmore", "before\n" + OLD, OLD.replace("plain line\n", ""), OLD.replace("last line", "a\n\nb\nlast line"),
         OLD.replace("First", "1st").replace("the end", "The end"), "", "\n", "\n\n\n", "something else", OLD.replace("\n", "\r\n"), OLD + "\n" + OLD]


def test_differing_branches_locate_edits(spark):
    for new, row in zip(EDITS, compared(spark, [(OLD, new) for new in EDITS])):
        assert (row.first_changed, row.last_changed, row.last_new) == changed_lines(OLD, new), new
        assert (row.likeness == 1) == (new == OLD) and 0 <= row.likeness <= 1


def test_likeness_follows_the_share_of_text_kept(spark):
    words = [f"word{i}, and more." for i in range(30)]
    same, most, half, none = (" ".join(words[:n] + [f"other{i}." for i in range(30 - n)]) for n in (30, 27, 15, 0))
    found = [r.likeness for r in compared(spark, [(same, t) for t in (same, most, half, none)])]
    assert found[0] == 1 and found == sorted(found, reverse=True)
    assert found[1] > 0.85 and found[2] == pytest.approx(0.5, abs=0.1) and found[3] < 0.1


def test_roots_are_equal_for_equal_texts_alone(spark):
    extra = ["a\nb", "a\n\nb", "a\n\n\nb", "ab", "a b", "b\na", "# a\nb", "a\n# b"]
    docs = odd_documents(spark, [*extra, None, "", " ", "x" * 100_000, "x" * 100_001])
    rows = docs.select("text", fingerprints.fingerprint(fingerprints.hash_tree(F.col("text"))).alias("root")).collect()
    texts = {r.text or "" for r in rows}
    assert len({r.root for r in rows}) == len(texts) == len({(r.text or "", r.root) for r in rows})
