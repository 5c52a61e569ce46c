"""Ranked search, license notices and spelling variants against brute force on small texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reviewguard.llm import jobs
from reviewguard.llm.licenses import IDENTIFIER, NAME, VERSION, Rule, find_licenses, license_rules
from reviewguard.llm.search import rank_documents
from reviewguard.llm.spelling import spelling_variants, word_counts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, best):
    """Scores every document for every item, one after the other."""
    held = [(i, Counter(terms(text))) for i, text in docs]
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    filled, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    for item, some in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1))) for t in some}
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * filled // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in some if t in c)
            scores += [(-score, i is None, i)] if score else []
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("block", [3, 1000])
def test_ranks_equal_those_of_a_full_comparison(shared, odd, none, block):
    rng = random.Random(12)
    words = ["ash", "Birch", "cédar", "elm", "fir2", "日本", "oak", "yew"]  # made up for the test
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(1, 9), k=n))
    docs = [(i, say(rng.randint(0, 30))) for i in range(60)] + [(61, None), (62, "...")]
    docs += [(100 + i, text) for i, text in docs[:9]] + [(None, "ash oak")]
    items = [(i, say(rng.randint(1, 4))) for i in range(8)] + [(3, "yew"), (8, None), (9, "nowhere"), (None, "fir2 elm")]
    tables = [shared.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    found = rank_documents(*tables, best=5, block_terms=block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, ranked(docs, items, 5)))
    assert rank_documents(none, tables[1]).count() == 0 and rank_documents(odd, none, item_col="doc_id").count() == 0
    best = rank_documents(odd, shared.createDataFrame([("q", "Three END")], "item_id string, text string")).collect()
    assert [r.doc_id for r in best] == [10, 7, 8, 9, None]


def test_inner_finds_of_lower_rank_are_suppressed(shared, odd, none):
    rules = [Rule("a-2", VERSION, ("a",), "a license 2"), Rule("a", NAME, ("a",), "a license"), Rule("id", IDENTIFIER, ("license",), "license"), Rule("same", NAME, ("a",), "a license")]
    # notices made up for the test
    texts = ["A License, 2; a license a license", "(a) no licence", None, "a license 2" * 2]
    rows = find_licenses(shared.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rules).orderBy("doc_id").collect()
    spans = lambda row, kept: [(f.first, f.last, f.label) for f in row.found if f.kept == kept]
    assert spans(rows[0], True) == [(0, 2, "a-2"), (1, 1, "id"), (3, 4, "a"), (4, 4, "id"), (5, 6, "a"), (6, 6, "id")]
    assert spans(rows[0], False) == [(0, 1, "a"), (0, 1, "same"), (3, 4, "same"), (5, 6, "same")]
    assert [(r.n_words, len(r.found)) for r in rows[1:3]] == [(3, 0), (0, 0)]
    assert find_licenses(odd).count() == odd.count() and find_licenses(none).count() == 0


@pytest.mark.parametrize(
    "text, want",
    [
        ("// SPDX-License-Identifier: MPL-2.0\n", {"mpl-2.0"}),
        ("Licensed under the Apache License, Version 2.0 (the License)", {"apache-2.0"}),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, sublicense", {"mit"}),
        ("Dieser Text ist mit Lizenz", set()),
        ("GNU Lesser General Public License v2.1 or the BSD license", {"lgpl-2.1", "bsd"}),
        ("CC BY-NC-SA 4.0", {"cc-by-nc-sa-4.0"}),
    ],
)
def test_rules_name_usual_notices(shared, text, want):
    row = find_licenses(shared.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {f.label for f in row.found if f.kept} == want


def test_every_rule_holds_the_words_it_needs():
    rules = license_rules()
    assert len(rules) > 300
    for rule in rules:
        assert all(word in rule.pattern for word in rule.needs), rule


def test_documents_name_plain_licenses_at_their_words(shared, tmp_path):
    # notices made up for the test
    texts = ["The MIT license. the mit-license!", "gnu General public License v3; cc by", "İmit license Kapache", None, "apache apache license"]
    shared.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.licensed_documents(shared, str(tmp_path)).collect()}
    phrases = {tuple(name.split()): label for name, label in jobs.PLAIN_NAMES.items()}
    for i, text in enumerate(texts):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", words)
        at = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        places, labels = sorted(k for k, _ in at), sorted({label for _, label in at})
        row = rows[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(at), ",".join(labels))
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if at else (None, None))
        assert set(labels) <= set(row.labels.split(",")) | {""} and (row.score > 0) == bool(at)


def variants(count):
    """Compares every word with every other one."""

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    beside = {w: [v for v in count if near(w, v)] for w in count}
    form = {w: min(some, key=lambda v: (-count[v], v)) for w, some in beside.items() if some}
    form = {w: v for w, v in form.items() if count[v] >= 2 * count[w]}
    for word, n in count.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, len(beside[word]), count.get(form.get(word))


def test_variants_equal_those_of_all_pairs(shared, none):
    rng = random.Random(13)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(400)} | {"lonely", "aaaaaaa", "aaaaaaaa"}
    count = {word: rng.choice([3, 3, 4, 7, 20, 90]) for word in words}
    found = spelling_variants(shared.createDataFrame(list(count.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == set(variants(count))
    assert spelling_variants(word_counts(none)).count() == 0


def test_long_chains_of_forms_end_at_one_root(shared):
    chain = [("a" * i + "b" * (12 - i), 3 * 2**i) for i in range(13)]
    rows = spelling_variants(shared.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in rows} == {"a" * 12} and sum(r.form is None for r in rows) == 1


def test_words_are_counted_over_all_documents(shared, odd):
    texts = ["Straße straße, STRAßE!", "ÉCOLE école×x Ωmega", None, "tiny tiny tiny"]
    docs = shared.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.n for r in word_counts(docs, min_count=1).collect()}
    assert found == {"straße": 3, "École": 1, "école×x": 1}
    assert {r.word: r.n for r in word_counts(odd, min_count=3).collect()} == {"three": 4}
