"""Rewriting documents so that surrogates take the place of personal data. Built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    zip_with,
)

from wheelsdown.llm.corpus import (
    ID_COLUMNS,
    get_passthrough_columns,
    row_key,
    join_findings_to_docs,
)
from wheelsdown.llm.pii.entities import (
    ALPHANUMERIC_CHARS,
    build_entity_pattern,
    dispatch_by_entity_type,
    classify_mention,
)
from wheelsdown.llm.pii.names import (
    CASELESS_LETTER,
    CASELESS_TITLES,
    GIVEN_NAMES,
    NAME_WORD,
    TITLES,
    GivenNames,
    build_person_pattern,
)
from wheelsdown.llm.pii.surrogates import assign_surrogates
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.sources.workspace import materialize

NOT_INSIDE_CASELESS_WORD = f"(?!{CASELESS_LETTER}(?<={CASELESS_LETTER}{{2}}))"
WORD_START = f"(?<![{ALPHANUMERIC_CHARS}]){NOT_INSIDE_CASELESS_WORD}(?:"
WORD_END = f")(?![{ALPHANUMERIC_CHARS}]){NOT_INSIDE_CASELESS_WORD}"
RESULT_COLUMNS = ("text", "n_replaced", "kinds_replaced")


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """One row per input row: the ``keep`` columns, the new ``text``, ``n_replaced`` and the sorted ``kinds_replaced``.

    Names, e-mail and IP addresses, phone, card, account and social security numbers and secrets get a surrogate of
    their type, script and format; a name's also keeps its gender. Throughout the corpus, all spellings of one entity
    get the same surrogate and different entities different ones. Once a document has named a person, the bare given
    name and surname are replaced too. The same data and ``key`` give the same result; keep the key secret, because
    it lets anyone test a guess at an original. Intermediate tables hold the originals: guard them like the input.

    Everything between the entities stays as it is. A null text stays null and an empty one empty, and repeated rows
    are rewritten alike.
    """
    if not key:
        raise ValueError("surrogates need a key")
    mentions = materialize(_extract_mentions(docs, given_names), "mentions")
    surrogates = assign_surrogates(mentions.filter("is_valid"), key, given_names)
    rows = join_findings_to_docs(
        docs,
        _build_replacements(mentions, surrogates),
        get_passthrough_columns(keep, RESULT_COLUMNS),
    )

    gaps = split("text", _build_mention_pattern(given_names))
    pieces = flatten(
        zip_with(gaps, "replacements", lambda gap, replacement: array(gap, replacement))
    )
    return rows.select(
        "carried.*",
        when(col("n_replaced") > 0, array_join(pieces, ""))
        .otherwise(col("text"))
        .alias("text"),
        coalesce("n_replaced", lit(0)).alias("n_replaced"),
        coalesce("kinds_replaced", array()).alias("kinds_replaced"),
    )


def _build_mention_pattern(given_names: GivenNames) -> Column:
    """The regular expression for all mentions in ``text``: the fixed forms, and each word of the names that it has."""
    people = regexp_extract_all(
        "text", lit(WORD_START + build_person_pattern(given_names) + WORD_END), 0
    )
    words = regexp_extract_all(array_join(people, " "), lit(NAME_WORD), 0)
    name_words = array_except(words, lit(TITLES + CASELESS_TITLES))
    return concat(
        lit(WORD_START),
        concat_ws("|", lit(build_entity_pattern()), name_words),
        lit(WORD_END),
    )


def _extract_mentions(docs: DataFrame, given_names: GivenNames) -> DataFrame:
    """A row for each match, also for those whose check digits show them not to be valid."""
    matches = regexp_extract_all("text", _build_mention_pattern(given_names), 0)
    return (
        docs.select(row_key().alias("row_key"), "text")
        .select("row_key", posexplode(matches).alias("place", "mention"))
        .withColumn("form", classify_mention(col("mention")))
        .select(
            "row_key",
            "place",
            "form.*",
            substr("mention", length("form.lead") + 1).alias("body"),
        )
        .withColumn(
            "value", dispatch_by_entity_type(lambda kind: kind.value_of(col("body")))
        )
        .withColumn(
            "is_valid",
            dispatch_by_entity_type(lambda kind: kind.is_valid(col("value"))),
        )
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """For each document with an entity, what takes the place of each of its matches."""
    is_replaced = col("surrogate").isNotNull()
    respelled = dispatch_by_entity_type(
        lambda kind: kind.respell(col("body"), col("surrogate"))
    )
    replacement = concat("lead", when(is_replaced, respelled).otherwise(col("body")))
    edit = struct(
        "place",
        replacement.alias("replacement"),
        when(is_replaced, col("kind")).alias("kind"),
    )
    matched = mentions.join(prepare_lookup(surrogates), ["kind", "value"], "left")
    edits = matched.groupBy("row_key").agg(sort_array(collect_set(edit)).alias("edits"))
    kinds = array_compact("edits.kind")
    return edits.filter(size(kinds) > 0).select(
        "row_key",
        col("edits.replacement").alias("replacements"),
        size(kinds).alias("n_replaced"),
        sort_array(array_distinct(kinds)).alias("kinds_replaced"),
    )
