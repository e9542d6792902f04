"""License phrases equal a plain search of the words; notices are found despite changed words."""

import re

from tests.helpers import data_root
from tests.llm.rows import odd_documents
from tickline.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    starts, labels = [], set()
    for label, phrase in licenses.PHRASES:
        phrase = phrase.split()
        for i in range(len(words) - len(phrase) + 1):
            if words[i:i + len(phrase)] == phrase:
                starts.append(i)
                labels.add(label)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def compare(docs, ids):
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    for r in docs.collect():
        if r["doc_id"] in ids:
            f = found[r["doc_id"]]
            assert (f["n_words"], f["n_base"], f["first_word"], f["last_word"], f["base_labels"]) == expected(r["text"])
            assert set(f["base_labels"].split(",")) - {""} <= set(f["labels"].split(",")) and 0 <= f["score"] <= 1


def test_phrases_of_the_landed_documents(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    compare(docs, {r["doc_id"] for r in docs.select("doc_id").collect()})


def test_odd_rows(spark):
    docs = odd_documents(spark, [None, "", "...", "CC-BY cc by CC\nBY", "general public general public license", "by cc",
                                 "all rights reserved all rights reserved", "x", "KİK Licens cc by", "license " * 5000])
    compare(docs, set(range(10)) - {7})
    assert licenses.scan(docs).count() == docs.count()
    assert licenses.scan(docs.limit(0)).count() == 0


def test_a_notice_with_changed_words(spark):
    texts = ["Foo. Permission is hereby granted, free of charge, to absolutely any person obtaining a copy of the software bar",
             "permission to park is granted to any person of the town",
             "Redistribution and use in source and binary forms, with or without changes, are permitted"]
    rows = sorted(licenses.scan(odd_documents(spark, texts)).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert [r["labels"] for r in rows[:3]] == ["mit", "", "bsd"]


def test_scattered_words_are_no_notice(spark):
    """A made-up text that holds every word pair of a notice's start, in order but far apart; the same notice in place counts."""
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files".split()
    scattered = " ".join(f"{a} {b} filler{i} more{i}" for i, (a, b) in enumerate(zip(notice, notice[1:])))
    docs = spark.createDataFrame([(0, scattered), (1, scattered + " " + " ".join(notice)), (2, " ".join(notice))], "doc_id long, text string")
    assert [r["labels"] for r in licenses.scan(docs).orderBy("doc_id").collect()] == ["", "mit", "mit"]


def test_later_parts_of_a_notice_are_found_alone(spark):
    warranty = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS%s
        BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"""
    texts = [warranty % " OR COPYRIGHT HOLDERS",
             "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
             "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
             "compiled binary, for any purpose, commercial or non-commercial, and by any means. " + warranty % "",
             "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
             '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
             "The software is provided to all members of the club, and any of them may use it for a particular purpose."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["labels"] for r in licenses.scan(docs).orderBy("doc_id").collect()] == ["mit", "bsd", "public-domain", "apache", ""]


def test_every_template_fits_its_votes():
    assert all(len(text.split()) - 1 <= 64 for _, text in licenses.PHRASES + licenses.NOTICES)
