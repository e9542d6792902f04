"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

# Pre-token pattern of byte-level BPE: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@dataclass(frozen=True)
class Vocabulary:
    """tokens: bytes of every id; merges: (left id, right id, merged id) by rank; special: whole-string tokens."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def printable_bytes() -> dict[str, int]:
    """Character that stands for each byte in the JSON file: itself if printable, else the next free one from 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    with open(path or default_path(), encoding="utf-8") as f:
        spec = json.load(f)
    vocab, to_byte = spec["model"]["vocab"], printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if token not in special}
    tokens |= {i: text.encode() for text, i in special.items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary(tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)
