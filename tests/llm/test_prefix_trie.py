"""The trie of conversations against all beginnings kept in a dictionary. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from locseq.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, digest string"


def expected(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    rows = {}
    for start in sorted(members, key=len, reverse=True):
        convs, next_ones = members[start], [rows[b] for b in below[start]]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(start))))
        saved = (len(convs) - 1) * len(start[-1][1].encode()) if start else 0
        rows[start] = (min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(next_ones),
                       sum(r[5] for r in next_ones) or 1, saved + sum(r[6] for r in next_ones), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def test_every_path_is_found_again():
    rng = random.Random(2)
    paths = [[trie.ROOT] for _ in range(400)]
    for path in paths:
        for _ in range(rng.randint(0, 70)):
            path.append(hashlib.md5(path[-1] + bytes([rng.random() < 0.1])).digest())
    built = trie.ZFastTrie()
    for i, path in enumerate(paths):
        built.insert(path, [1] * (len(path) - 1), i, 1)
        for known in paths[:i + 1]:
            edge = built.exit_edge(known)
            assert edge.depth == len(known) - 1 and edge.path[edge.depth] == known[-1]
    assert {node[0] for node in built.nodes()} == {digest for path in paths for digest in path}
