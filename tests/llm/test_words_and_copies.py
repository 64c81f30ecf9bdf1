"""Near copies, spelling variants and ranked search, against brute force on small invented tables."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tunelake.llm import lexical, minhash, spelling
from tests.llm.test_texts import SCHEMA, invented_rows, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_copies(seed=5, groups=8, copies=12):
    """Made-up texts in groups of copies with more and more words replaced."""
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        for changed in range(copies):
            copy = list(words)
            for at in rng.sample(range(60), changed % 5):
                copy[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [(1000 + i, t, None, None, None) for i, t in enumerate(texts)]


def brute_force_groups(rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(lowered(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group[top(i)] = top(j)
    firsts = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            firsts[top(i)] = min(firsts.get(top(i), doc_id), doc_id)
    return Counter((r[0], len(s), firsts.get(top(i)), r[0] is not None and r[0] == firsts.get(top(i))) for i, (r, s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("block", [minhash.BLOCK, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    """Small blocks give the comparison between blocks something to do."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = invented_rows() + near_copies()
    assert rows_of(minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA))) == brute_force_groups(rows)


def test_equal_minima_estimate_the_similarity():
    rng = np.random.default_rng(3)
    both, one, two = (rng.integers(0, 1 << 63, n, np.uint64) for n in (800, 100, 100))
    bits = [minhash.packed_bits(minhash.minima(np.concatenate([both, own]), 1024)).view(np.uint64) for own in (one, two)]
    differ = bits[0] ^ bits[1]
    equal = 1024 - int(np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(minhash.LOW_BITS)).sum())
    assert abs((equal / 1024 - 0.25) / 0.75 - 0.8) < 0.06
    assert equal >= minhash.least_equal(0.8, 1024)


def edits(a, b):
    """The edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(4)
    letters = "aeinorstéÿ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(25)]
    for word in words[:25]:  # made-up misspellings, some of them of misspellings
        for base in (word, words[-1]):
            at = rng.randrange(len(base))
            words.append(base[:at] + rng.choice(["", rng.choice(letters), base[at] + rng.choice(letters)]) + base[at + 1 :])
    texts = [", ".join([w.capitalize()] * rng.choice([1, 4, 5, 6, 30, 200])) for w in words]
    texts += [None, "", "short one", "12 !?", "Éclair " * 7, "éclair " * 40, texts[0]]
    texts += ["rainiest " * 300, "rainiast " * 40, "rainast " * 7]  # each leads to the one before
    docs = spark.createDataFrame([(i, t, "w", "n", "r") for i, t in enumerate(texts)], "doc_id int, text string, word string, n string, root string")

    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(t)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if edits(w, v) == 1] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = Counter((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())
    assert any(form[w] and root(w) != form[w] for w in counts)
    assert rows_of(spelling.spelling_variants(docs)) == want


def test_words_one_edit_apart_share_a_signature():
    rng = random.Random(6)
    for _ in range(500):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randrange(6, 12)))
        at = rng.randrange(len(word) + 1)
        for other in (word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :]):
            assert set(spelling.signatures(word, 3)) & set(spelling.signatures(other, 3))


def brute_force_ranking(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(doc_id, Counter(term.findall(lowered(text)))) for doc_id, text, *_ in docs]
    counted = [(doc_id, c, sum(c.values())) for doc_id, c in counted if c]
    total, holding = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = Counter()
    for item, text in set(items):
        found = []
        for doc_id, c, n in counted:
            m = 10 + 90 * n * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(term.findall(lowered(text))) & c.keys()
            )
            if score > 0:
                found.append((-score, doc_id))
        out.update((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1))
    return out


@pytest.mark.parametrize(("block", "opened", "terms"), [(1 << 13, 128, 1 << 17), (16, 2, 40)])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, block, opened, terms):
    """Small settings give several blocks, several steps of a search and several passes."""
    for name, value in (("BLOCK_DOCS", block), ("OPENED", opened), ("QUERY_TERMS", terms)):
        monkeypatch.setattr(lexical, name, value)
    docs = [r for r in invented_rows() if r[0] is not None] + near_copies()
    rng = random.Random(8)
    items = [(i, " ".join(rng.sample(docs[rng.randrange(len(docs))][1] and docs[3 + i][1].split() or ["none"], 1) + rng.sample(docs[60 + i][1].split(), 12))) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "nowhere"), (23, "ONE"), (23, "ONE"), (24, "漢字 w1 w2"), (25, docs[0][1])]
    frames = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    assert rows_of(lexical.ranked(*frames, 10)) == brute_force_ranking(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "some words", None, None, None)], SCHEMA)
    assert minhash.near_duplicates(empty).count() == 0
    assert spelling.spelling_variants(empty).count() == 0
    assert lexical.ranked(empty, items).count() == 0
    assert lexical.ranked(some, items.limit(0)).count() == 0
