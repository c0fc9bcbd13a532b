"""Assign a collision-free surrogate to each distinct entity in a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
)

from wheelsdown.llm.pii.entities import NAME_ENTITY_TYPE, dispatch_by_entity_type
from wheelsdown.llm.pii.names import GivenNames, build_name_rotation
from wheelsdown.schema import DataError
from wheelsdown.sources.tables import create_literal_table
from wheelsdown.sources.workspace import materialize

# Almost every entity is assigned in the first pass, so later passes try many candidates at once for the few remaining.
ATTEMPT_RANGES_BY_PASS = (
    range(0, 2),
    range(2, 16),
    range(16, 40),
    range(40, 104),
    range(104, 232),
)


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Return one row with a ``surrogate`` for each distinct (``kind``, ``value``) pair and for each given name.

    Given names are rotated among themselves. For all other entities, candidates are generated from a keyed hash. A
    candidate is rejected if it matches a value in the corpus or an assigned surrogate; if several entities generate the
    same candidate, the earliest attempt wins, then the smallest value. This keeps distinct entities distinct and never
    maps one to another's identity. If a format has too few unused values to assign every entity, ``DataError`` is
    raised rather than leaving that entity in the text.
    """
    rotation = [
        (NAME_ENTITY_TYPE.name, name, surrogate)
        for name, surrogate in build_name_rotation(given_names, key).items()
    ]
    name_surrogates = create_literal_table(
        entities.sparkSession, rotation, "kind string, value string, surrogate string"
    )
    mapping = _merge_surrogates(entities.select("kind", "value"), name_surrogates)
    for attempts in ATTEMPT_RANGES_BY_PASS:
        mapping = materialize(
            _merge_surrogates(
                mapping, _select_available_candidates(mapping, key, attempts)
            ),
            "surrogates",
        )
        unassigned = mapping.filter(col("surrogate").isNull()).select("kind").first()
        if unassigned is None:
            return mapping
    raise DataError(
        f"too few unused surrogates are left for entities of kind {unassigned.kind}"
    )


def _merge_surrogates(mapping: DataFrame, assignments: DataFrame) -> DataFrame:
    combined = mapping.unionByName(assignments, allowMissingColumns=True)
    return combined.groupBy("kind", "value").agg(F.max("surrogate").alias("surrogate"))


def _select_available_candidates(
    mapping: DataFrame, key: str, attempts: range
) -> DataFrame:
    # Hash twice, as HMAC does, to prevent length extension attacks on the seeds.
    inner_hash = sha2(concat_ws("\n", lit(key), "kind", "attempt", "value"), 256)
    candidate = dispatch_by_entity_type(
        lambda entity_type: entity_type.invent(
            col("value"), col("seed"), col("attempt")
        )
    )
    candidates = (
        mapping.filter(col("surrogate").isNull())
        .withColumn("attempt", explode(sequence(lit(attempts[0]), lit(attempts[-1]))))
        .withColumn("seed", sha2(concat(lit(key), inner_hash), 256))
        .groupBy(candidate.alias("candidate"))
        .agg(F.min(struct("attempt", "value", "kind")).alias("winner"))
    )
    used_values = mapping.select(
        explode(array_compact(array("value", "surrogate"))).alias("candidate")
    )
    available = candidates.join(used_values, "candidate", "left_anti").select(
        "candidate", "winner.*"
    )
    return available.groupBy("kind", "value").agg(
        min_by("candidate", "attempt").alias("surrogate")
    )
