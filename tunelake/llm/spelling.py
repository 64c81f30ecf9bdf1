"""Spelling variants: words that differ by one letter, each led to the form that most texts use.

Words one edit apart have nearly the same letters. A word is taken as the set of its letters, each
with the number of its occurrence ("nn" holds a first and a second n). One inserted or deleted letter
changes one element of that set, a replaced letter two. If the elements are dealt to ``PARTS`` parts,
two changes touch at most two parts, so two such words agree on all parts but some two. Every choice
of two parts to leave out gives a signature of the rest, and words that share a signature are
compared. No variant can be missed, and most other words never meet.

One edit also spares either the beginning or the end of a word. Each signature is therefore made
twice, once with each end of the word, which keeps common sets of letters apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunelake.llm.scratch import saved

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form must be this many times as frequent as the word it replaces.
DOMINANCE = 5
PARTS = 4
#: Different words that a task counts before it passes the counts on.
WORDS_HELD = 200_000


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters in the ``text`` of all ``docs``, and how often each occurs.

    Only A-Z are lower-cased. Words of under ``min_length`` letters or ``min_count`` occurrences are
    left out. A null text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                counts.update(run.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield flush()
        yield flush()

    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(word: str, end_length: int) -> list[int]:
    """The signed 64-bit signatures of a word; two words one edit apart have one in common."""
    parts, seen = [0] * PARTS, Counter()
    for letter in word:
        element = xxh3_64_intdigest(f"{letter}{seen[letter]}")
        parts[element % PARTS] += element
        seen[letter] += 1
    ends = xxh3_64_intdigest(f"{word[:end_length]}-"), xxh3_64_intdigest(f"-{word[-end_length:]}" if end_length else "-")
    out = []
    for k, left_out in enumerate(combinations(range(PARTS), 2)):
        rest = sum(parts) - sum(parts[p] for p in left_out)
        for end in ends:
            mixed = ((rest ^ end) * 0x9E3779B97F4A7C15 + k) & 0xFFFFFFFFFFFFFFFF
            out.append(mixed - (1 << 64) if mixed >> 63 else mixed)
    return out


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word, n, other, other_n``: all pairs of ``words(word, n)`` exactly one edit apart, both ways.

    An edit inserts, deletes or replaces one code point. Words have ``min_length`` letters at least.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w, min_length // 2) for w in batch["word"].to_pylist()]
            owner = pa.array([i for i, s in enumerate(found) for _ in s], pa.int32())
            columns = [pa.array([x for s in found for x in s], pa.int64()), batch["word"].take(owner), batch["n"].take(owner)]
            yield pa.RecordBatch.from_arrays(columns, ["signature", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature bigint, word string, n bigint")
    signed = saved(signed, "spelling-signatures")
    others = signed.withColumnsRenamed({"word": "other", "n": "other_n"})
    one_edit = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = signed.join(others, "signature").where(one_edit).select("word", "n", "other", "other_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` with ``root``, the last word reached by going from form to form.

    Words without a form are their own root. Each round doubles the steps that are known, so the
    rounds grow with the logarithm of the longest way; a way cannot lead back, as each form is more
    frequent than the word before.
    """
    # Only words that have a form have a way to go.
    moving = saved(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = moving.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = saved(moving.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        moving = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(moving, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """The words of ``docs`` with the more usual spelling of each.

    Takes ``text``; other columns are ignored, and repeated rows count as often as they stand there.
    Returns one row per word: ``word``; ``form``, its most frequent near word (ties: the first in
    code-point order) if that is at least ``dominance`` times as frequent, else null; ``root``, where
    the forms lead in the end; ``n``, its occurrences; ``n_near``, the number of near words;
    ``form_n``, the occurrences of the form. Words are near if one edit apart. No texts, no rows.
    """
    words = saved(word_counts(docs, min_length, min_count), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best")
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= dominance * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    return with_roots(saved(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
