"""Operators over texts, against brute force on small invented tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from tunelake.llm import leaks, passages, pieces, repeats, simhash, substrings
from tunelake.llm.automata import SuffixAutomaton
from tunelake.llm.components import connected_components

WORDS = "the of and to a in rain stone river light é ß 漢字 over under near".split()
SCHEMA = "doc_id bigint, text string, source string, row string, repeated string"


def invented_rows(seed=1):
    """Made-up texts with copies, near copies, shared passages, nulls, empty texts and repeated ids."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    passage, texts = say(60), [say(rng.randrange(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[1], texts[2] + " more", f"{say(20)}\n{passage} {say(9)}", f"{passage} {say(30)}", passage.upper()]
    texts += [None, "", "  ", "one", "one", "a" * 900, "same " * 300, "\ttabs\x0band breaks\n" * 20]
    rows = [(i, t, "s", "r", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], None, None, None), (7, texts[5], "s", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_rows(), SCHEMA)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_near_duplicates_match_all_pairs(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in invented_rows()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 2)
    firsts = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, f"{p:016x}", firsts[g]) for (d, p), g in zip(prints, group))
    assert rows_of(simhash.near_duplicates(docs)) == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_crowded_fingerprints_stay_connected(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, *(sum(1 << b for b in rng.sample(range(12), rng.randrange(1, 5))) for _ in range(90))}
    found = {r.fp: r.root for r in simhash.groups(spark.createDataFrame([(v,) for v in values], "fp bigint"), max_bits).collect()}
    near = {v: [w for w in values if (v ^ w).bit_count() <= max_bits] for v in values}
    for v in values:
        reach, todo = {v}, [v]
        while todo:
            more = set(near[todo.pop()]) - reach
            reach |= more
            todo += more
        assert {w for w in values if found[w] == found[v]} == reach


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {90: 90, 91: 90}
    assert connected_components(edges.limit(0)).count() == 0


def test_matching_statistics_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        added = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(10))] for _ in range(rng.randrange(5))]
        automaton = SuffixAutomaton()
        for words in added:
            automaton.add(words)
        runs = {tuple(words[i:j]) for words in added for j in range(len(words) + 1) for i in range(j)}
        asked = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(12)]
        want = [max((n for n in range(1, i + 1) if tuple(asked[i - n : i]) in runs), default=0) for i in range(1, 13)]
        assert list(automaton.matching_statistics(asked)) == want


def test_repeated_passages_match_brute_force(docs):
    first, want = {}, Counter()
    texts = [(d, (t or "").encode().split()) for d, t, *_ in invented_rows()]
    for doc_id, words in texts:
        for i in range(len(words) - 12 if doc_id is not None else 0):
            first[tuple(words[i : i + 13])] = min(first.get(tuple(words[i : i + 13]), doc_id), doc_id)
    removed_of = {}
    for doc_id, words in texts:
        starts = [i for i in range(len(words) - 12) if doc_id is not None and first[tuple(words[i : i + 13])] < doc_id]
        removed = {j for i in starts for j in range(i, i + 13)}
        removed_of[doc_id, len(words)] = removed
        want[doc_id, len(removed)] += 1
    found = passages.with_repeated_words(docs.drop("repeated")).select("doc_id", "repeated").collect()
    assert Counter((r.doc_id, sum(b - a for a, b in passages.merged(r.repeated))) for r in found) == want
    cut = passages.without_repeated_words(docs)
    assert cut.columns == docs.columns and cut.where("repeated IS NOT NULL").count() == 0
    left = Counter((r.doc_id, len((r.text or "").encode().split())) for r in cut.collect())
    assert left == Counter((d, len(w) - len(removed_of[d, len(w)])) for d, w in texts if len(w) - len(removed_of[d, len(w)]) or not removed_of[d, len(w)])


def test_repeated_substrings_match_brute_force(docs):
    texts = [(d, (t or "").encode()) for d, t, *_ in invented_rows()]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[doc_id, hashlib.sha256(kept).hexdigest()] += 1
    found = substrings.with_repeated_bytes(docs.drop("repeated")).select("doc_id", "text", "repeated").collect()
    got = Counter()
    for r in found:
        text = (r.text or "").encode()
        kept = b"".join(text[a:b] for a, b in substrings.kept_parts(len(text), substrings.merged(r.repeated)))
        got[r.doc_id, hashlib.sha256(kept).hexdigest()] += 1
    assert got == want


def crowded_rows():
    """Made-up texts that share one line with different text around it; some share more of it."""
    rng = random.Random(11)
    say = lambda n: " ".join(f"{rng.randrange(10**6):06}" for _ in range(n))
    line = " ".join(f"common{i}" for i in range(12))
    around = [(say(10), say(10)) for _ in range(repeats.GROUP_ROWS * 3 // 2)]
    around[50:90] = [(around[i][0], say(10)) for i in range(40)]
    around[100:120] = [around[0]] * 20
    return [(i, f"{a} {line} {b}") for i, (a, b) in enumerate(around)]


def bounded(with_repeats):
    """``with_repeats``, but comparing fails for a group that is larger than promised."""

    def checked(docs, windows, repeated, payloads, compare, *more):
        most = repeats.GROUP_ROWS

        def watched(batches):
            rows = Counter()
            for batch in batches:
                rows.update(batch["anchor"].to_pylist())
                assert max(rows.values(), default=0) <= most
                yield batch

        return with_repeats(docs, windows, repeated, payloads, lambda batches: compare(watched(batches)), *more)

    return checked


def test_substrings_around_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(substrings, "with_repeats", bounded(substrings.with_repeats))
    rows = crowded_rows()
    seen = Counter(t[i : i + 120] for _, t in rows for i in range(len(t) - 119))
    want = {d: {j for i in range(len(t) - 119) if seen[t[i : i + 120]] > 1 for j in range(i, i + 120)} for d, t in rows}
    found = substrings.with_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 120).collect()
    assert {r.doc_id: {j for a, b in substrings.merged(r.repeated) for j in range(a, b)} for r in found} == want
    assert 60 <= sum(map(bool, want.values())) < len(rows) / 10


def test_passages_around_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(passages, "with_repeats", bounded(passages.with_repeats))
    rows, first, want = crowded_rows(), {}, {}
    for doc_id, text in rows:
        words = text.split()
        starts = [i for i in range(len(words) - 12) if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id]
        want[doc_id] = {j for i in starts for j in range(i, i + 13)}
    found = passages.with_repeated_words(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: {j for a, b in passages.merged(r.repeated) for j in range(a, b)} for r in found} == want
    assert 50 <= sum(map(bool, want.values())) < len(rows) / 10


@pytest.mark.parametrize("found", [substrings.with_repeated_bytes, passages.with_repeated_words])
def test_copies_of_a_crowded_text_share_rows(spark, monkeypatch, found):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 100)
    saved, held = repeats.saved, []

    def noted(df, label):
        stored = saved(df, label)
        if label == "repeats-crowded":
            held.append(stored.count())
        return stored

    monkeypatch.setattr(repeats, "saved", noted)
    # Made-up text, the same in all documents.
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text) for i in range(2000)], "doc_id bigint, text string").coalesce(4)
    rows = found(docs).collect()
    whole = [(0, len(text) if found is substrings.with_repeated_bytes else 60)]
    keeps = {r.doc_id for r in rows if repeats.merged(r.repeated) != whole}
    assert len(rows) == 2000 and keeps == (set() if found is substrings.with_repeated_bytes else {0})
    # Each document has several stretches, but far fewer rows stand for them than there are documents.
    assert 0 < held[0] < 1000


def test_suffix_order_matches_sorting():
    import numpy as np

    data = b"abracadabra" * 3 + b"abc"
    order, same = substrings.suffix_order(np.frombuffer(data, np.uint8), 5)
    keys = [data[i : i + 5].ljust(5, b"\0") for i in order]
    assert keys == sorted(keys) and [False, *(a == b for a, b in zip(keys, keys[1:]))] == same.tolist()


def test_leaks_match_exact_containment(spark, docs):
    rng = random.Random(4)
    texts = [t for _, t, *_ in invented_rows() if t and len(t.split()) > 25][:12]
    items = [(i, " ".join(t.split()[3 : 3 + rng.randrange(6, 22)])) for i, t in enumerate(texts)]
    items += [(50, items[0][1] + " with an unrelated tail of words that is long enough"), (51, None), (52, ""), (53, "one"), (None, "one"), items[2]]
    items += [(60 + n, " ".join(texts[n].split()[5 : 5 + n])) for n in range(1, 5)] + [(70, "rain stone of nowhere")]
    words = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    want = set()
    for doc_id, text, *_ in invented_rows():
        for item_id, item in items:
            wanted, held = words(item), words(text)
            own = shingles(wanted)
            inside = any(held[i : i + len(wanted)] == wanted for i in range(len(held)))
            if item_id is not None and own and (inside or len(own & shingles(held)) / len(own) >= 0.8):
                want.add((doc_id, item_id))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = leaks.leaks(docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 10
    assert {61, 62, 63, 64} <= {item for _, item in want}
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()
    leaking = {t for d, t, *_ in invented_rows() if any(d == x for x, _ in want)}
    clean = leaks.without_leaks(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(t not in leaking for _, t, *_ in invented_rows())


def test_tokens_of_split_texts_equal_the_library(spark):
    model, rng = pieces.read_model(), random.Random(9)
    parts = ["a", "the", "ing", "tion", "é", "漢", "🙂", " ", "  ", "\n", "ation", "▁"]
    rows = [(i, "".join(rng.choice(parts[: 6 if i % 2 else 12]) for _ in range(rng.randrange(400)))) for i in range(40)]
    rows += [(90, None), (91, ""), (92, " "), (93, "a" * 300), (94, " " * 300)]
    tokens = pieces.with_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), model, "ids", chunk_chars=40)
    got = {r.doc_id: (r.ids, r.back) for r in pieces.with_text(tokens, model, "ids", "back").collect()}
    # The library itself spells the model's sign for a space as a space.
    assert got == {i: (None if t is None else model.whole.encode(t), t and t.replace("▁", " ")) for i, t in rows}


def test_transfer_matrices_combine_in_any_grouping():
    model = pieces.read_model()
    text = " " + "abstractionationing" * 9
    a, b, c = (model.transfer(text, i, j) for i, j in ((0, 50), (50, 110), (110, len(text))))
    assert min(len(a[0]), len(b[0])) > 1
    assert (pieces.combined(pieces.combined(a, b), c) == pieces.combined(a, pieces.combined(b, c))).all()
