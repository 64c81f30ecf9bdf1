"""Text jobs over forum posts: word counts and part-of-speech tagging.

The tagger is trained with Spark from labelled words. It is a back-off lexicon: the most
frequent tag of a (previous word, word) pair, else of the word, else of the word's shape and
suffix, else of its shape alone. Training is a handful of grouped counts; tagging is a few
equi-joins against those lexicons, which are broadcast only when a row count proves them
small. Nothing runs in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.operators.topk import top_k
from tunelake.sources import read_table

POSTS = "posts"
TAGGED = "tagged_words"

# Words are runs of letters, digits or underscores (any script); every other visible
# character is a token of its own.
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def title_word_count_df(posts: DataFrame, k: int = 5) -> DataFrame:
    words = posts.select(F.explode(F.split(F.col("data.title"), " ")).alias("col"))
    counts = words.groupBy("col").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("col").asc()])


def title_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common words of post titles split on single spaces; case, punctuation and
    empty tokens are kept."""
    return title_word_count_df(read_table(spark, tables_dir, POSTS))


TITLE_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(data.title, ' ')) AS col FROM posts WHERE data.title IS NOT NULL),
c AS (SELECT col, count(*) AS count FROM w GROUP BY col)
SELECT col, count, CAST(row_number() OVER (ORDER BY count DESC, col) AS INTEGER) AS rank
FROM c ORDER BY count DESC, col LIMIT 5
"""

# --- tagger ---------------------------------------------------------------------------------------


def word_shape(word: Column) -> Column:
    """A coarse class of a token: capitalised, lower-case, number or punctuation."""
    return (
        F.when(word.rlike(r"^\p{Lu}"), F.lit("C"))
        .when(word.rlike(r"^\p{Ll}"), F.lit("L"))
        .when(word.rlike(r"^\p{N}"), F.lit("D"))
        .otherwise(F.lit("P"))
    )


def _features(tokens: DataFrame) -> DataFrame:
    """Adds the lookup keys to rows of (…, prev_word, word)."""
    w = F.col("word")
    return tokens.withColumns(
        {
            "_shape": word_shape(w),
            "_suffix": F.lower(F.substring(w, -3, 3)),
        }
    )


def _most_frequent_tag(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = df.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.min_by("tag", F.struct(-F.col("_n"), F.col("tag"))).alias(name))
    return best


def train_tagger(labelled: DataFrame) -> dict[str, DataFrame]:
    """Lexicons from rows of (sentence_id, position, word, tag)."""
    in_sentence = Window.partitionBy("sentence_id").orderBy("position")
    rows = _features(labelled.withColumn("prev_word", F.lag("word").over(in_sentence)))
    rows = rows.withColumn("prev_word", F.coalesce(F.col("prev_word"), F.lit("")))
    return {
        "pair": _most_frequent_tag(rows, ["prev_word", "word"], "_t_pair"),
        "word": _most_frequent_tag(rows, ["word"], "_t_word"),
        "suffix": _most_frequent_tag(rows, ["_shape", "_suffix"], "_t_suffix"),
        "shape": _most_frequent_tag(rows, ["_shape"], "_t_shape"),
    }


def apply_tagger(tokens: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Adds ``tag`` to rows carrying ``prev_word`` ('' at the start) and ``word``."""
    rows = _features(tokens)
    rows = rows.join(model["pair"], ["prev_word", "word"], "left")
    rows = rows.join(model["word"], ["word"], "left")
    rows = rows.join(model["suffix"], ["_shape", "_suffix"], "left")
    rows = rows.join(model["shape"], ["_shape"], "left")
    tag = F.coalesce("_t_pair", "_t_word", "_t_suffix", "_t_shape", F.lit("NN"))
    return rows.withColumn("tag", tag).drop("_shape", "_suffix", "_t_pair", "_t_word", "_t_suffix", "_t_shape")


def held_out(labelled: DataFrame, every: int = 10) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows: sentences whose id is a multiple of ``every`` are held out."""
    test = F.col("sentence_id") % every == 0
    return labelled.where(~test), labelled.where(test)


def pos_tagger_eval_df(labelled: DataFrame) -> DataFrame:
    train, test = held_out(labelled)
    model = train_tagger(train)
    in_sentence = Window.partitionBy("sentence_id").orderBy("position")
    tokens = test.select(
        "sentence_id",
        "position",
        "word",
        F.col("tag").alias("gold"),
        F.coalesce(F.lag("word").over(in_sentence), F.lit("")).alias("prev_word"),
    )
    tagged = apply_tagger(tokens, model)
    return tagged.agg(
        F.count(F.lit(1)).alias("tokens"),
        (F.count_if(F.col("tag") == F.col("gold")) / F.count(F.lit(1))).alias("accuracy"),
    )


def pos_tagger_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on nine in ten labelled sentences; report token count and accuracy on the rest."""
    return pos_tagger_eval_df(read_table(spark, tables_dir, TAGGED))


def title_tokens(posts: DataFrame) -> DataFrame:
    """One row per token of each title: id, position, previous token and token."""
    tokens = posts.select(
        F.col("data.id").alias("id"), F.regexp_extract_all(F.col("data.title"), F.lit(TOKEN_PATTERN), 0).alias("_toks")
    )
    exploded = tokens.select("id", "_toks", F.posexplode("_toks").alias("position", "word"))
    prev = F.when(F.col("position") > 0, F.element_at("_toks", F.col("position"))).otherwise(F.lit(""))
    return exploded.select("id", "position", prev.alias("prev_word"), "word")


def tagged_title_tokens(posts: DataFrame, labelled: DataFrame) -> DataFrame:
    return apply_tagger(title_tokens(posts), train_tagger(labelled))


def tag_title_tokens_df(posts: DataFrame, labelled: DataFrame) -> DataFrame:
    # Tags depend on the title alone, so each distinct title is tagged once and posts look theirs up.
    titles = posts.select(F.struct(F.col("data.title").alias("id"), F.col("data.title").alias("title")).alias("data"))
    tagged = tagged_title_tokens(titles.where("data.title IS NOT NULL").distinct(), labelled)
    grouped = tagged.groupBy(F.col("id").alias("title")).agg(F.sort_array(F.collect_list(F.struct("position", "tag", "word"))).alias("_t"))
    annotation = F.transform(
        "_t", lambda t: F.struct(t["tag"].alias("result"), F.create_map(F.lit("word"), t["word"]).alias("metadata"))
    )
    titled = posts.select(F.col("data.id").alias("id"), F.col("data.title").alias("title"))
    empty = F.array().cast("array<struct<result:string,metadata:map<string,string>>>")
    return titled.join(grouped.select("title", annotation.alias("pos")), "title", "left").select(
        "id", "title", F.coalesce(F.col("pos"), empty).alias("pos")
    )


def tag_title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post title's tokens with a part-of-speech tag, as (result, {'word': token}) pairs."""
    return tag_title_tokens_df(read_table(spark, tables_dir, POSTS), read_table(spark, tables_dir, TAGGED))


def top_proper_nouns_df(posts: DataFrame, labelled: DataFrame, k: int = 20) -> DataFrame:
    tagged = tagged_title_tokens(posts, labelled).where(F.col("tag").isin(*PROPER_NOUN_TAGS))
    counts = tagged.groupBy(F.col("word").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("value").asc()], rank=None)


def top_proper_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most often tagged NNP or NNPS in post titles."""
    return top_proper_nouns_df(read_table(spark, tables_dir, POSTS), read_table(spark, tables_dir, TAGGED))
