"""License notices in texts, found by word pairs that line up with a template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickline.llm.storage import read_table

# Phrases that must stand word for word: (label, words).
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Notices that may differ in some words: (label, words of one part of the published notice). Each part is found by itself
# and has at most 64 word pairs. Parts that two licenses have in common are left to the words that tell them apart.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
               "as is basis without warranties or conditions of any kind either express or implied"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
            "disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including "
            "but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("bsd", "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or "
            "consequential damages including but not limited to procurement of substitute goods or services"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
            "warranty of merchantability or fitness for a particular purpose"),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
            "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "shall the authors or copyright holders be liable for any claim"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("public-domain", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or "
                      "as a compiled binary for any purpose commercial or non commercial and by any means"),
    ("public-domain", "the author or authors of this software dedicate any and all copyright interest in the software to the public domain"),
]
NOTICE_SHARE = 0.7
SLACK = 3


def words_of(text: Column) -> Column:
    """Runs of 0-9, a-z and characters beyond ASCII, after lower-casing A-Z.

    The two letters beyond ASCII whose lower case is an ASCII one are set aside first.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def pair_hashes(words: Column) -> Column:
    """A hash of each word with the next; none for the last word."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession) -> DataFrame:
    """(template, label, exact, pairs, at, pair): every word pair of the templates and its place."""
    entries = [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES]
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                              F.lit(text).alias("text")) for i, (label, text, exact) in enumerate(entries)])
    templates = spark.range(1).select(F.explode(rows).alias("t")).select("t.*").withColumn("hashes", pair_hashes(words_of(F.col("text"))))
    return templates.select("template", "label", "exact", F.size("hashes").alias("pairs"), F.posexplode("hashes").alias("at", "pair"))


def scan(docs: DataFrame) -> DataFrame:
    """License labels of every whole text; one row per row of ``docs``.

    Every word pair of a text is joined to the templates' pairs. A pair at word i
    that is the template's pair j votes for the diagonal i - j, the place where
    the template would start. A phrase stands where all its pairs vote for one
    diagonal. For a notice, the diagonals of each band of ``SLACK`` are merged, which
    bridges as many added or missing words, and the span counts if it holds at least
    ``NOTICE_SHARE`` of the notice's pairs. Its words then stand in place: the same words
    scattered over a text lie in no one band.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word
    (their least and greatest start), base_labels, labels (with the notices') and
    score (the greatest share of a template found). Null counts as empty, which has
    no words and no labels.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    # The null after the last pair gives every text a row of its own, also without any hit.
    pairs = texts.select("doc_id", "row", F.size("words").cast("bigint").alias("n_words"),
                         F.posexplode(F.concat(pair_hashes(F.col("words")), F.array(F.lit(None).cast("bigint")))).alias("i", "pair"))
    hits = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left") \
                .where(F.col("template").isNotNull() | F.col("pair").isNull())
    text, template = ["row", "doc_id", "n_words"], ["template", "label", "exact", "pairs"]
    diagonals = hits.groupBy(*text, *template, (F.col("i") - F.col("at")).alias("start")) \
                    .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at"))).alias("found"))

    # A notice's words stand in place if their diagonals lie within one band; what votes elsewhere doesn't count.
    band = Window.partitionBy("row", "template").orderBy("start").rangeBetween(0, SLACK)
    spans = diagonals.withColumn("found", F.when(F.col("exact"), F.col("found")).otherwise(F.bit_or("found").over(band))) \
                     .withColumn("start", F.col("start").cast("bigint"))
    share = F.bit_count("found") / F.col("pairs")
    good = spans.withColumn("share", F.when(share >= F.when(F.col("exact"), 1.0).otherwise(NOTICE_SHARE), share))
    exact = F.col("exact") & F.col("share").isNotNull()
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return good.groupBy(*text).agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"), names(exact).alias("base_labels"),
        names(F.col("share").isNotNull()).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return scan(read_table(spark, root, "documents"))
