"""Small document tables with odd rows, made up for the tests."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, bucket string"

ODD_TEXTS = [
    None, "", " ", "\n\n\t ", "!!! ??? ...", "12345 67", "a", "it's we'll  two   spaces ", "naïve über 你好 \U0001f600\U0001f468‍\U0001f469‍\U0001f467",
    "<|endoftext|> inside <|endoftext|>", "x" * 3000, "ab" * 700 + " " * 50, "é́    \x1c\x1d tab\tend", "the same line\nthe same line\n", "\x00\x07 control",
]


def odd_documents(spark, texts=None):
    """Odd texts, one repeated row, one repeated id, a null id, and columns named like the operators' own."""
    texts = ODD_TEXTS if texts is None else texts
    rows = [(i, t, "en", "src", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    rows += rows[7:8] + [(7, "another text under a used id", None, None, None, None, None),
                         (None, "no id", "en", "src", 5, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
