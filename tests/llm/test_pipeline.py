"""The corpus pipeline from end to end, on small tables made up for the test."""

import hashlib
import random

import corpus_pipeline
from tunelake.llm import passages, pieces, substrings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, repeated int, token_ids string, quality_score int"


def write_tables(spark, folder, docs):
    """Texts of bad quality end their words in signs; every tenth document has no label."""
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    labels = [(d[0], int("$$" not in (d[1] or "")), 0) for d in docs if d[0] is not None and d[0] % 10]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    items = [(1, "a question that nobody should have seen before the test"), (2, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(folder / "benchmark.parquet"))


def say(rng, words, mark=""):
    return " ".join(rng.choice("kamorit") + str(rng.randrange(10**6)) + mark for _ in range(words))


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(5)
    texts = [say(rng, 40, "" if i % 3 else "$$") for i in range(400)]
    passage = say(rng, 30)
    texts += [texts[1], f"{say(rng, 20)} {passage}", f"{say(rng, 20)} {passage}", None, ""]
    texts += [f"{say(rng, 30)} A question that nobody should have seen before the test {say(rng, 9)}"]
    docs = [(i, t, "aa", "s", len(t or ""), 7, "x", 1) for i, t in enumerate(texts)]
    write_tables(spark, tmp_path, docs)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {i for i in range(400) if i % 3}
    assert len(good - set(found)) <= 5 and len(set(found) & (set(range(400)) - good)) <= 5
    assert 400 not in found and 405 not in found
    assert found[401].text == texts[401] and found[402].text == texts[402].removesuffix(passage).rstrip()
    model = pieces.read_model().whole
    assert all(r.token_ids == model.encode(r.text) and r.repeated == 7 for r in found.values() if r.text is not None)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_digests_of_what_is_kept(spark, tmp_path):
    rng = random.Random(6)
    shared = say(rng, 40)
    texts = [f"{shared} {say(rng, 5)}", f"{say(rng, 5)}\n{shared}\tend", None, "short"]
    write_tables(spark, tmp_path, [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)])
    sha = lambda data: hashlib.sha256(data).hexdigest()
    kept = [texts[0].split(), [*texts[1].split()[:5], "end"], [], ["short"]]
    want = {(i, len((t or "").split()), len((t or "").split()) - len(k), sha(" ".join(k).encode())) for i, (t, k) in enumerate(zip(texts, kept))}
    assert {tuple(r) for r in passages.document_passages(spark, str(tmp_path)).collect()} == want
    left = [(t or "").replace(shared, "") for t in texts]
    want = {(i, len(t or ""), len(t or "") - len(k), int(t is not None and k != t), sha(k.encode())) for i, (t, k) in enumerate(zip(texts, left))}
    assert {tuple(r) for r in substrings.document_substrings(spark, str(tmp_path)).collect()} == want
