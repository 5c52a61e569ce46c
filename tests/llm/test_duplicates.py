"""Exact, near and line duplicates against brute force on small texts."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from reviewguard.llm.exact import RadixTree, exact_duplicates, normalised
from reviewguard.llm.lines import LineRuns, drop_repeated_lines
from reviewguard.llm.links import components
from reviewguard.llm.simhash import codeword_indices, fingerprint, near_duplicates, near_keys, near_links


def test_tree_counts_strings_that_share_prefixes():
    random.seed(3)
    keys = ["".join(random.choices("ab", k=random.randint(0, 6))).encode() for _ in range(500)]
    tree, want = RadixTree(), defaultdict(list)
    for owner, key in enumerate(keys):
        tree.insert(key, owner, 1)
        want[key].append(owner)
    assert {key: (owner, n) for key, owner, n in tree.drain()} == {k: (min(v), len(v)) for k, v in want.items()}
    assert not list(tree.drain())


@pytest.mark.parametrize("text, want", [(None, b""), ("", b""), ("\n \t", b" "), (" a\n b ", b" a b "), ("a b", b"a\xc2\xa0b")])
def test_white_space_runs_become_one_space(text, want):
    assert normalised(text) == want


def test_exact_duplicates_of_odd_documents(odd, none):
    rows = {r.doc_id: r for r in exact_duplicates(odd).collect()}
    assert len(rows) == odd.count()
    assert rows[7].group_size == rows[9].group_size == 4 and rows[9].keep_id == 7 and rows[7].kept
    assert rows[None].keep_id == 7 and not rows[None].kept
    assert rows[1].keep_id == 0 and rows[3].keep_id == 2
    assert exact_duplicates(none).count() == 0


def test_words_two_bits_apart_share_a_codeword():
    random.seed(5)
    words = np.array([random.getrandbits(23) for _ in range(300)], np.int64)
    flips = [0] + [1 << b for b in range(23)] + [1 << a | 1 << b for a, b in itertools.combinations(range(23), 2)]
    indices = codeword_indices(words)
    for flip in flips:
        other = codeword_indices(words ^ flip)
        common = (indices[:, :, None] == other[:, None, :]) & (indices[:, :, None] >= 0)
        assert common.any(axis=(1, 2)).all()
    assert set((indices >= 0).sum(axis=1)) <= {1, 6}


def test_fingerprints_two_bits_apart_share_a_key():
    random.seed(6)
    for _ in range(200):
        one = random.getrandbits(64)
        other = one ^ 1 << random.randrange(64) ^ 1 << random.randrange(64)
        keys, owners = near_keys(np.array([one, other], np.uint64).view(np.int64))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


@pytest.mark.parametrize("crowd", [1, 256])
def test_links_join_the_same_groups_with_and_without_crowded_keys(shared, crowd):
    random.seed(7)
    prints = [0, -1]
    for _ in range(120):
        prints.append(random.choice(prints) ^ 1 << random.randrange(63) ^ 1 << random.randrange(63))
    prints = sorted(set(prints))
    root = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2 and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    table = shared.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, owner long")
    found = {r.node: r.root for r in components(near_links(table, 2, crowd)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_components_of_a_long_chain(shared):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = shared.createDataFrame(list(zip(chain, chain[1:])) + [(100, 100), (70, 71)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 60)} | {(71, 70)}


def test_near_duplicates_of_odd_documents(odd, none):
    rows = {r.doc_id: r for r in near_duplicates(odd, shingle_words=3).collect()}
    assert len(rows) == odd.count()
    assert rows[0].fingerprint == "0" * 16 and {rows[i].component_id for i in (0, 1, 2, 3)} == {0}
    assert rows[None].component_id == rows[9].component_id == 7
    assert fingerprint("A  b", 3) == fingerprint("a b", 3) != 0
    assert near_duplicates(none, shingle_words=3).count() == 0


def test_repeated_lines_stay_in_the_newest_document(shared, odd, none):
    notice = "This Notice stands at the foot of every single page"
    texts = [f"line {i} of its own\n  {notice.upper() if i % 2 else notice}\t\nend" for i in range(9)] + [notice, None, "\n"]
    docs = shared.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert [rows[i].n_dropped for i in range(12)] == [1] * 9 + [0, 0, 0]
    assert rows[3].text == "line 3 of its own\nend" and rows[9].text == notice
    assert rows[10].n_lines == 1 and rows[11].n_lines == 2
    assert sum(r.n_dropped for r in drop_repeated_lines(docs, min_documents=11).collect()) == 0
    assert drop_repeated_lines(odd).count() == odd.count() and drop_repeated_lines(none).count() == 0


def test_runs_keep_the_first_owner_through_compaction(shared):
    runs, want = LineRuns(), {}
    for batch in range(9):
        lines = [(n, 0, 100 - batch) for n in range(batch, batch + 3)]
        runs.add(shared.createDataFrame(lines, "low long, high long, owner long"))
        for n, _, owner in lines:
            want.setdefault(n, owner)
    assert {r.low: r.owner for r in runs.owners().collect()} == want and runs.owners().count() == len(want)
    assert sum(map(len, runs.levels)) < 9
