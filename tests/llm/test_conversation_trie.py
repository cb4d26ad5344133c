"""The conversation trie against plain Python.  All conversations are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ripple.llm import conversation_trie
from ripple.llm.conversation_trie import numbered_turns, prefix_trie, with_shared_openings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn int, role string, text string, depth string, high int"


@pytest.fixture(scope="module")
def rows():
    """Short turns drawn from few texts, so that many conversations begin alike; some equal, some odd."""
    rng = random.Random(5)
    texts = ["hello there", "how  do\tI cook rice ?", "like this", "", None, "thanks", "é́ 😀 \x1c one"]
    out = []
    for conv in [*range(0, 130), 400, 777, 10**12, -3]:
        if conv % 20 == 0 and conv > 60:
            continue  # no conversation to borrow from
        for turn in range(rng.choice([1, 1, 2, 4, 7])):
            out.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(texts)))
    out += [(conv, turn, "user", f"same {turn}") for conv in range(1000, 1100) for turn in range(3)]
    out += [(5, None, None, "first"), (6, 1, "user", "again"), (6, 1, "user", "again"), (7, 1, "a", "tie"), (7, 1, "b", "a tie")]
    return out


def described(sequences):
    """The nodes of a trie of ``{conv_id: turns}``."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(WORD.findall(node[-1][1])) if node else 0
            leaves[node[:depth]] += not children[node]
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node)) for node, convs in members.items()}
    return sorted((len(node), min(convs), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def found(turns):
    return sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in prefix_trie(turns).collect())


def ordered(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: tuple(x[1:] for x in sorted(some)) for conv, some in turns.items()}


@pytest.mark.parametrize("listed", [65_536, 7])
def test_trie_of_whole_conversations(spark, rows, monkeypatch, listed):
    monkeypatch.setattr(conversation_trie, "RANGE", listed)
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    assert found(numbered_turns(table)) == described(ordered(rows))


def test_shared_openings(spark, rows):
    own = ordered(rows)
    rebuilt = {}
    for conv, turns in own.items():
        opening = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = own.get(conv - int(conv / 20) * 20 if conv < 0 else conv // 20 * 20, ())[:opening] if conv >= 0 else ()
        if conv < 0:  # the remainder has the sign of the id
            rebuilt[conv] = own.get(0, ())[:opening]
        rebuilt[conv] += turns[opening:]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    assert found(with_shared_openings(numbered_turns(table))) == described(rebuilt)
    assert () in rebuilt.values()


def test_no_conversations(spark):
    assert prefix_trie(numbered_turns(spark.createDataFrame([], SCHEMA))).count() == 0
