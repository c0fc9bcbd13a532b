"""SimHash fingerprints and multi-index Hamming search (Norouzi et al., 2012), using only Spark built-in functions."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from wheelsdown.operators.lookups import (
    broadcast_if_small,
    broadcast_limit,
    materialize_with_size,
)

FINGERPRINT_BITS = 64


def with_bitwise_majority(
    df: DataFrame, vote_exprs: Sequence[str], output_col: str
) -> DataFrame:
    """Add a long column with the bitwise majority of ``vote_exprs``, which must be ``2**k - 1`` SQL expressions.

    All 64 bit positions are counted in parallel by layers of full adders. Each adder reduces three longs of the same
    weight to a sum and a carry of twice the weight; the final carry is the majority. Spark compiles this to about five
    machine instructions per vote, whereas array functions are interpreted and would take hundreds.
    """
    if len(vote_exprs) & (len(vote_exprs) + 1):
        raise ValueError(
            f"{len(vote_exprs)} votes are not one less than a power of two"
        )
    temp_names = (f"{output_col}_{i}" for i in count())
    # Inline the votes in their adders so that Spark treats them as common subexpressions and generates separate
    # methods for them. As columns, they would end up in a single method too large for the JVM to compile.
    adder_df, operands_by_weight = df, {1: [f"({expr})" for expr in vote_exprs]}
    while any(len(operands) > 1 for operands in operands_by_weight.values()):
        layer, next_operands = {}, defaultdict(list)
        for weight, operands in operands_by_weight.items():
            while len(operands) >= 3:
                a, b, c, *operands = operands
                total, carry = next(temp_names), next(temp_names)
                layer |= {
                    total: F.expr(f"{a} ^ {b} ^ {c}"),
                    carry: F.expr(f"({a} & {b}) | ({c} & ({a} | {b}))"),
                }
                next_operands[weight].append(total)
                next_operands[2 * weight].append(carry)
            next_operands[weight] += operands
        adder_df, operands_by_weight = adder_df.withColumns(layer), next_operands
    return adder_df.select(
        *df.columns,
        col(operands_by_weight[max(operands_by_weight)][0]).alias(output_col),
    )


@dataclass(frozen=True)
class HammingIndex:
    """Finds all pairs of fingerprints with a Hamming distance of at most ``radius``.

    Fingerprints are split into blocks. If two fingerprints differ in at most ``radius`` bits, at least one block
    differs in at most ``radius // n_blocks`` bits. One side of the join expands each block to all values within that
    distance, so an equi-join on the blocks is guaranteed to find every match.
    """

    radius: int = 7
    n_blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.n_blocks <= FINGERPRINT_BITS:
            raise ValueError(f"invalid settings: {self}")

    def search(
        self, probe_df: DataFrame, indexed_df: DataFrame, within: str
    ) -> DataFrame:
        """Join rows that match on the ``within`` column and whose ``fingerprint`` values are within the radius.

        A pair may be returned once per block. The index stores only distinct fingerprints; the remaining columns are
        joined back onto the few matches.
        """
        indexed_df, n_bytes = materialize_with_size(indexed_df)
        index, probe_flips = self._index(
            indexed_df.select(within, "fingerprint").distinct(), within
        )
        distance = bit_count(col("fingerprint").bitwiseXOR(col("near")))
        matches = (
            self._keyed(probe_df, within, probe_flips)
            .join(index, "block_key")
            .filter(distance <= self.radius)
        )
        payload_df = broadcast_if_small(
            indexed_df.withColumnRenamed("fingerprint", "near"), n_bytes
        )
        return matches.join(payload_df, [within, "near"]).drop("block_key", "near")

    def _index(self, fingerprints: DataFrame, within: str) -> tuple[DataFrame, int]:
        """Return the ``block_key`` to ``near`` fingerprint lookup and the number of bit flips for the probe side.

        Flipping bits on the index side minimizes probes but multiplies the index size. If that expansion alone would
        prevent a broadcast, the probe side is expanded instead, which is far cheaper than shuffling it. Both strategies
        produce the same pairs.
        """

        def build_index(n_flips: int) -> DataFrame:
            return self._keyed(fingerprints, within, n_flips).select(
                "block_key", col("fingerprint").alias("near")
            )

        max_flips = self.radius // self.n_blocks
        base_index, base_bytes = materialize_with_size(build_index(0))
        expanded_bytes = base_bytes * len(self._variants(max_flips)) // self.n_blocks
        if base_bytes <= broadcast_limit(fingerprints.sparkSession) < expanded_bytes:
            return broadcast(base_index), max_flips
        return broadcast_if_small(build_index(max_flips), expanded_bytes), 0

    def _variants(self, max_flips: int) -> list[tuple[range, tuple[int, ...]]]:
        """Pair each block's bit positions with every combination of up to ``max_flips`` of them."""
        return [
            (range(low, high), flipped)
            for low, high in pairwise(
                FINGERPRINT_BITS * block // self.n_blocks
                for block in range(self.n_blocks + 1)
            )
            for n_flips in range(max_flips + 1)
            for flipped in combinations(range(low, high), n_flips)
        ]

    def _keyed(self, df: DataFrame, within: str, max_flips: int) -> DataFrame:
        """Explode each row into one ``block_key`` per block and combination of up to ``max_flips`` bit flips."""
        variants = [
            struct(
                _bit_mask(bits).alias("block_mask"),
                _bit_mask(flipped).alias("flip_mask"),
            )
            for bits, flipped in self._variants(max_flips)
        ]
        block = (
            col("fingerprint")
            .bitwiseAND(col("block_mask"))
            .bitwiseXOR(col("flip_mask"))
        )
        join_key = xxhash64(within, "block_mask", block)
        return df.select("*", inline(array(*variants))).select(
            *df.columns, join_key.alias("block_key")
        )


def _bit_mask(bits: Sequence[int]) -> Column:
    return lit(
        sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
    ).cast("long")
