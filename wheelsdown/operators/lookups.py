"""Size checks for lookup tables that are usually tiny but grow with the data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from wheelsdown.runtime import get_shuffle_partitions
from wheelsdown.sources.workspace import checkpoint

BROADCAST_LIMIT_CONF = "spark.wheelsdown.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A Bloom filter is a table of numbered 64-bit words. At this load about one in a hundred absent keys passes it.
BLOOM_BYTES_PER_WORD = 32
BLOOM_KEYS_PER_WORD = 4
BLOOM_BITS_PER_KEY = 3


def estimate_size_bytes() -> Column:
    """An aggregate for a table's size: the length of its rows as JSON, which errs on the large side."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that a lookup may have to be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast a table of measured size up to the limit.

    Beyond it the join is a sort-merge join, whose hot keys adaptive execution splits over several tasks.
    """
    return (
        broadcast(table)
        if n_bytes <= broadcast_limit(table.sparkSession)
        else table.hint("merge")
    )


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``table`` once, and return it with its size in bytes."""
    stored = checkpoint(table)
    return stored, stored.agg(estimate_size_bytes()).first()[0]


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Compute ``table`` once, measure it and pick the way it is joined by that size."""
    return broadcast_if_small(*materialize_with_size(table))


def left_join_sparse(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """A left join for large rows of which only a small share has a match, such as texts and the findings about them.

    Beyond the limit, a Bloom filter of the table's keys is broadcast in its place, and only the rows that pass it are
    shuffled; for this ``rows`` is read twice. The filter is held to the limit too. The more keys crowd into it, the
    more rows pass in vain, which changes no result.
    """
    stored, n_bytes = materialize_with_size(table)
    limit = broadcast_limit(rows.sparkSession)
    if n_bytes <= limit:
        return rows.join(broadcast(stored), key, "left")

    n_words = max(
        1, min(stored.count() // BLOOM_KEYS_PER_WORD, limit // BLOOM_BYTES_PER_WORD)
    )
    word_no = pmod(xxhash64(key), lit(n_words)).alias("bloom_word_no")
    bits = _bloom_mask(key)
    words = stored.groupBy(word_no).agg(bit_or(bits).alias("bloom_word"))
    probed = rows.select("*", word_no).join(broadcast(words), "bloom_word_no", "left")
    passes = col("bloom_word").bitwiseAND(bits).eqNullSafe(bits)
    candidates, unmatched = (
        probed.filter(side).drop(*words.columns) for side in (passes, ~passes)
    )
    return candidates.join(stored.hint("merge"), key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bloom_mask(key: str) -> Column:
    """The bits that a key sets in its word."""
    places = (
        pmod(F.hash(key, lit(number)), lit(64)) for number in range(BLOOM_BITS_PER_KEY)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), place) for place in places),
    )


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """An inner join with a lookup that is broadcast up to the limit, and salted by the column ``spread_by`` beyond.

    This is for results that are next grouped or joined by the same key, where adaptive execution splits no hot key.
    """
    stored, n_bytes = materialize_with_size(table)
    if n_bytes <= broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(stored), key)
    salted = rows.withColumn(
        "salt",
        pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession))),
    )
    copies = salted.select(key, "salt").distinct().join(stored.hint("merge"), key)
    return salted.join(copies.hint("merge"), [key, "salt"]).drop("salt")
