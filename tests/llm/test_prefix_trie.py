"""The prefix trie equals one built in memory, also for long, empty and repeated conversations.

All conversations here are made up for the test.
"""

import hashlib

from pitwall.llm.prefix_trie import marked_turns, prefix_trie


def plain_trie(sequences):
    """Every prefix of every (role, text) sequence, with the figures that the operator returns."""
    members = {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    below = {}
    for prefix in sorted(members, key=len, reverse=True):
        under = [below[c] for c in children.get(prefix, [])]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        below[prefix] = (sum(n for n, _ in under) or 1, own + sum(s for _, s in under))
    rows = []
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children.get(prefix, [])),
                     *below[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_one_built_in_memory(spark):
    sequences = {}
    for conv_id in range(1, 400):
        shared = [("user", "hello there"), ("assistant", "how can I help you")] if conv_id % 3 else [("user", "hello")]
        sequences[conv_id] = shared + [("user", f"say {conv_id % 5}"), ("", "")] * (conv_id % 4)
    sequences[-7] = [("user", "hello there")] + [("user", f"turn {i % 2}") for i in range(40)]
    sequences[500] = sequences[-7][:24] + [("user", "another end")]
    sequences[501] = sequences[-7][:16]
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    sequences |= {600: [], 3: sequences[3]}
    others = spark.createDataFrame([(600,), (3,), (None,)], "conv_id long")
    got = prefix_trie(marked_turns(turns), others).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(sequences)


def test_no_conversations_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(marked_turns(turns)).count() == 0
