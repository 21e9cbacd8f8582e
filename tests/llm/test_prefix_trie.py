import hashlib
import random
from collections import Counter, defaultdict

from skyledger.llm.prefix_trie import gather_turns, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth long"


def nodes_by_brute_force(conversations):
    """Every node with its counts, from the list of turns of each conversation."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
                  for p, m in members.items())


def nodes(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(gather_turns(df)).collect())


def test_tree_equals_brute_force(spark):
    """Made-up turns of few words, so that many conversations share openings over several tasks."""
    rng = random.Random(11)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["hi", "why?", ""])) for _ in range(rng.randint(1, 6)))
                     for c in range(0, 400_000, 1000)}
    conversations |= {c: (("user", "the same"), ("", "answer")) for c in range(100_001, 100_400)}
    rows = [(c, i or None, r or None, t or None, 7) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    assert nodes(spark.createDataFrame(rows, SCHEMA)) == nodes_by_brute_force(conversations)


def test_copies_of_a_conversation_in_distant_id_ranges(spark):
    conversations = {c: (("user", "made-up question"),) for c in (5, 70_000, 300_000)} | {9: (("user", "made-up question"), ("bot", "x"))}
    rows = [(c, i, r, t, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    assert nodes(spark.createDataFrame(rows, SCHEMA)) == nodes_by_brute_force(conversations)


def test_odd_rows(spark):
    assert nodes(spark.createDataFrame([], SCHEMA)) == []
    found = nodes(spark.createDataFrame([(None, None, None, None, 0), (None, 1, "user", "x", 0), (4, 1, "user", "x", 0),
                                         (4, 1, "user", "x", 0)], SCHEMA))
    assert [n[:5] for n in found] == [(-1, 0, -1, 2, 2), (-1, 1, -1, 1, 1), (-1, 2, -1, 1, 0), (4, 1, -1, 1, 1), (4, 2, 4, 1, 0)]
