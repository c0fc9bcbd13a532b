"""What the searches for known passages share: words, shingles and the way back from a hit to the text around it.

Everything here is made of built-in functions and runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
    xxhash64,
)

from wheelsdown.llm.corpus import row_key
from wheelsdown.operators.lookups import prepare_lookup

# A hit places a passage only roughly, and inserted words lengthen it. So it may reach this far on either side.
SLACK_WORDS, SLACK_SHARE = 2, 0.1


def normalized_words(text: str) -> Column:
    """The runs of letters and digits, none for a null. Upper case also makes ß equal to SS, and ς to σ."""
    return regexp_extract_all(
        upper(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def word_hashes(words: Column | str) -> Column:
    """A 64-bit hash of each word."""
    return coalesce(transform(words, lambda word: xxhash64(word)), array())


def shingles(words: str, n_words: int) -> Column:
    """The runs of ``n_words`` words, in order and as text; none if there are fewer words."""
    firsts = F.slice(words, 1, greatest(size(words) - n_words + 1, lit(0)))
    return transform(
        firsts, lambda _, place: concat_ws(" ", F.slice(words, place + 1, n_words))
    )


def passage_padding_words(n_words: Column) -> Column:
    """How far a passage may reach beyond either end of something sought that has ``n_words`` words."""
    return SLACK_WORDS + ceil(n_words * SLACK_SHARE).cast("int")


def compare_passages(
    docs: DataFrame, hits: DataFrame, known: DataFrame, shingle_words: int
) -> DataFrame:
    """For each distinct hit, the shingles ``held`` by the document there and the ``first_word`` of the first of them.

    A hit says that the document with ``row_key`` may hold ``sought``, of ``n_words`` words, from word ``start`` on.
    ``known`` has the ``wanted`` shingles of everything sought, and its columns are added, as are all shingles
    ``offered`` there from word ``first`` on. Only documents with a hit are split into words again. Repeated rows give
    their results repeatedly.
    """
    places = hits.groupBy("row_key").agg(
        collect_set(struct("sought", "start", "n_words")).alias("places")
    )
    texts = docs.select(row_key().alias("row_key"), "text").join(
        prepare_lookup(places), "row_key"
    )
    worded = texts.select("row_key", "places", normalized_words("text").alias("words"))
    slack = passage_padding_words(col("n_words"))
    first = greatest(col("start") - slack, lit(0))
    end = col("start") + col("n_words") + slack
    passage = F.slice("words", first + 1, greatest(end - first, lit(0)))
    placed = worded.select("row_key", "words", inline("places"))
    passages = placed.select(
        "row_key", "sought", first.alias("first"), passage.alias("passage")
    )
    return (
        passages.join(prepare_lookup(known), "sought")
        .withColumn("offered", shingles("passage", shingle_words))
        .withColumn("held", array_intersect("offered", "wanted"))
        .withColumn(
            "first_word",
            col("first") + array_position("offered", get("held", 0)).cast("int") - 1,
        )
        .select("row_key", *known.columns, "first", "offered", "held", "first_word")
    )
