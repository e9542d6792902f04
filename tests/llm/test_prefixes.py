import hashlib
from collections import defaultdict

import pytest

from tickline.llm.prefixes import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(turns, conversations=()):
    """Every node of the trie, from a dictionary of all prefixes."""
    said = {c: [] for c in conversations if c is not None}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, hashlib.md5(
                (hashlib.md5((role or "").encode()).hexdigest() + hashlib.md5((text or "").encode()).hexdigest()).encode()).hexdigest(), role or "", text or ""))
    said = {c: tuple(t[3:] for t in sorted(ts)) for c, ts in said.items()}
    members = defaultdict(list)
    for c, path in said.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
    return sorted([(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), leaves[path], saved[path],
                    hashlib.sha256(",".join(str(c) for c in sorted(ids) if said[c] == path).encode()).hexdigest()) for path, ids in members.items()], key=str)


def nodes(spark, turns, conversations=None, **options):
    # Two columns clash with the operator's own.
    rows = spark.createDataFrame([(*t, "own", 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, path string, depth int")
    known = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted((tuple(r) for r in prefix_trie(rows, known, **options).select(COLUMNS).collect()), key=str)


# Chat turns made up for the test: shared openings, copies, repeated and null turns, and one long conversation.
TURNS = [(c, t, "user" if t % 2 == 0 else "assistant", text) for c, texts in {
    1: ["hi", "hello", "how are you"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello"], 5: ["hi"], 6: ["yo", "hello"],
    7: ["hi", "hello", "how are you", "fine \U0001f600"], 8: [""], 9: [None, "x"], 10: ["hi", "hello", "how are you"], 11: ["z"] * 300,
} .items() for t, text in enumerate(texts)]
TURNS += [(12, None, "user", "first"), (12, 5, None, None), (12, 5, None, None), (12, 5, "user", "tie"), (None, 0, "user", "no id")]
TURNS += [(c, t, "user", f"{c % 7 if t else 'same'}") for c in range(100, 160) for t in range(c % 4)]


@pytest.mark.parametrize("block_turns", [1, 7, 40, 200_000])
def test_equals_brute_force_for_any_blocks(spark, block_turns):
    known = [1, 2, 50, 51, None, *range(100, 160)]
    assert nodes(spark, TURNS, known, block_turns=block_turns) == expected(TURNS, known)


def test_copies_across_blocks(spark):
    turns = [(c, t, "user", f"turn {t}") for c in range(500) for t in range(3)]
    assert nodes(spark, turns, block_turns=50) == expected(turns)


def test_few_or_no_turns(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [], [4, 2]) == expected([], [4, 2])
    assert nodes(spark, TURNS[:1]) == expected(TURNS[:1])
