"""Classifiers and vector search: held-out accuracy and brute force on small invented tables."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.llm import language, quality, topk, toxicity

SOUNDS = {"aa": ["ka", "mo", "ri", "ta"], "bb": ["sch", "ung", "ein", "ver"]}


def text_in(rng, lang, words, mark=""):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) + mark for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: low quality ones end words in signs, toxic ones hold an invented insult."""
    rng, docs, labels = random.Random(2), [], []
    for i in range(700):
        good, toxic, lang = int(rng.random() < 0.7), int(rng.random() < 0.3), rng.choice("ab") * 2
        text = text_in(rng, lang, rng.randrange(15, 60), "" if good else "$$")
        docs.append((i, f"{text} Zworgle {text_in(rng, lang, 5)}" if toxic else text, lang, "s"))
        labels.append((i, good, toxic))
    docs += [(900, None, None, None), (901, "", "aa", None), (902, "123 !!", "bb", None), (None, "ka mo", "aa", None), docs[0]]
    labels += [(None, 1, 1), (901, None, None), (3, labels[3][1], labels[3][2])]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )


@pytest.mark.parametrize(("module", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_classifier_on_held_out_rows(labelled, module, label):
    docs, labels = labelled
    scored = module.with_score(docs, module.fit(docs, labels, 4, 2), "score")
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    held_out = scored.join(labels, "doc_id").where((quality.id_remainder(F.col("doc_id"), 4) == 2) & F.col(label).isNotNull())
    right = held_out.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.9


def test_classifiers_without_labels_answer_evenly(labelled):
    docs, labels = labelled
    for module in (quality, toxicity):
        scores = module.with_score(docs, module.fit(docs, labels.limit(0), 4, 2), "score").select("score").distinct().collect()
        assert [r.score for r in scores] == [pytest.approx(0.5)]


def test_language_of_held_out_and_mixed_texts(labelled, spark):
    docs, _ = labelled
    held_out = language.id_remainder(F.col("doc_id"), 3) == 1
    field = language.fit(docs.where(~held_out))
    found = language.with_language(docs.where(held_out), field, "found").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    assert found.select(F.avg((F.col("found.lang") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = language.with_language(docs.where("doc_id BETWEEN 900 AND 902"), field, "found").select("found.*").collect()
    assert {tuple(r) for r in odd} == {("und", 0.0)}
    signs = language.with_language(spark.createDataFrame([("½ ²",), ("Ⅷ 12",)], "text string"), field, "found")
    assert {tuple(r) for r in signs.select("found.*").collect()} == {("und", 0.0)}
    rng = random.Random(8)
    # A text without spaces is one word, and its middle counts.
    joined = [text_in(rng, "aa", 3) + text_in(rng, "bb", 60) + text_in(rng, "aa", 3)]
    assert field.profiles([joined[0].replace(" ", "")])[0][1] > 0.9
    profile = field.profiles([text_in(rng, "aa", 30) + " " + text_in(rng, "bb", 10)])[0]
    assert profile[0] == pytest.approx(0.75, abs=0.1)


def test_word_probabilities_match_enumeration():
    from itertools import product

    rng = np.random.default_rng(6)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = math.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        want[range(4), path] += weight
    want /= want.sum(axis=1, keepdims=True)
    both = language.forward_backward(np.concatenate([scores, scores[:2]]), np.array([4, 2]), moves)
    assert np.allclose(both[:4], want)


def test_top_k_matches_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(5)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [1, 2]), (302, None), (None, [1, 1]), rows[20]]
    found = topk.top_k(spark.createDataFrame(rows, "id bigint, terms array<bigint>"), F.col("id") % 20 == 0, 7).collect()
    known, want = [(i, t) for i, t in rows if i is not None and t is not None], Counter()
    for n, (query, terms) in enumerate(known):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(terms, t)), i) for m, (i, t) in enumerate(known) if m != n)
            want.update((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1))
    assert Counter(map(tuple, found)) == want and sum(n for (q, *_), n in want.items() if q == 20) == 14


def test_nearest_embeddings_count_in_64ths(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (1, [0.99, 0.0]), (2, [0.0, 1.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, None), (6, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = topk.nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 32 * 63), (0, 2, 2, -64)]
