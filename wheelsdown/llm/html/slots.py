"""Extract the content of a host template's slots and select the slots that make up the article."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wheelsdown.llm.html.templates import UNSPLIT_PART, deduce_templates, extract_host
from wheelsdown.llm.html.tokens import (
    TextBlock,
    Element,
    Page,
    iter_container_scores,
    tokenize,
)
from wheelsdown.operators.lookups import prepare_lookup, left_join_sparse

# Outside an article element, a block with a lower ratio of non-link characters is treated as a link list.
MIN_NON_LINK_RATIO = 0.2


@dataclass(frozen=True)
class Template:
    """The parts of a host's template needed for extraction."""

    tokens: Set[int] = frozenset()
    slot_weights: Mapping[int, float] = field(default_factory=dict)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page as ``page_id``, ``url``, ``text``, ``n_chars`` and ``by_template``.

    Returns one row per input row, including duplicates. ``templates`` is the output of ``deduce_templates`` and is
    computed from ``pages`` by default. The article is the slot content of the container with the most non-link text
    across the host; ties go to the first. Template text and boilerplate such as menus, ads and comments are excluded.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.

    Extraction falls back to per-page scoring, with ``by_template`` false, if the host is null, has too few pages for a
    template, or has the same article on every page so that the template covers all of it. Null or empty HTML produces
    empty text.
    """
    templates = deduce_templates(pages) if templates is None else templates
    df = pages.select(
        col("page_id").cast("long"), "url", "html", extract_host("url").alias("host")
    )
    schema = "page_id bigint, url string, text string, by_template boolean"
    extracted = _with_templates(df, templates).mapInArrow(_extract_text_batches, schema)
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def _with_templates(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the template's ``tokens`` and ``slot_weights``, limited to those found in the page if ``page`` is set."""
    parts = templates.select(
        "host", "part", flatten("classes.tokens").alias("tokens"), "slot_weights"
    )
    unsplit = parts.filter(col("part") == UNSPLIT_PART).drop("part")
    split = parts.filter(col("part") != UNSPLIT_PART)
    by_host = df.join(prepare_lookup(unsplit), "host", "left").withColumn(
        "page", lit(None).cast("long")
    )
    if split.isEmpty():
        return by_host

    join_key = struct("host", xxhash64("html").alias("html_hash")).alias("key")
    html_df = df.join(prepare_lookup(split.select("host").distinct()), "host").select(
        join_key, "html"
    )
    schema = "host string, html_hash bigint, tokens array<bigint>"
    tokens = (
        html_df.select("key.*", "html")
        .mapInArrow(_extract_distinct_tokens, schema)
        .dropDuplicates(["host", "html_hash"])
    )
    exploded = split.withColumn("token", explode("tokens"))
    lookup = prepare_lookup(
        exploded.select(
            "host", "token", try_element_at("slot_weights", "token").alias("weight")
        )
    )
    matched = tokens.select("host", "html_hash", explode("tokens").alias("token")).join(
        lookup, ["host", "token"]
    )
    weights = map_from_entries(
        collect_list(when(col("weight").isNotNull(), struct("token", "weight")))
    )
    page_aggs = {
        "tokens": collect_list("token"),
        "slot_weights": weights,
        "page": col("html_hash"),
    }
    by_page = matched.groupBy("host", "html_hash").agg(
        *(expr.alias(f"own_{name}") for name, expr in page_aggs.items())
    )
    page_templates = by_page.withColumn("key", struct("host", "html_hash")).drop(
        "host", "html_hash"
    )
    joined = left_join_sparse(by_host.select("*", join_key), page_templates, "key")
    return joined.withColumns(
        {name: coalesce(f"own_{name}", name) for name in page_aggs}
    ).select(by_host.columns)


def _extract_distinct_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [
            list(set(tokenize(source.as_py()).tokens)) for source in batch["html"]
        ]
        yield batch.drop_columns("html").append_column(
            "tokens", pa.array(tokens, pa.list_(pa.int64()))
        )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        template_cache: dict[tuple[str | None, int | None], Template] = {}
        texts, by_template = [], []
        for i, key in enumerate(
            zip(batch["host"].to_pylist(), batch["page"].to_pylist(), strict=True)
        ):
            if key not in template_cache:
                tokens = batch["tokens"][i].as_py()
                weights = batch["slot_weights"][i].as_py()
                template_cache[key] = Template(
                    frozenset(tokens or ()), dict(weights or ())
                )
            page = tokenize(batch["html"][i].as_py())
            text = (
                _extract_main_text(page, template_cache[key])
                if template_cache[key].tokens
                else ""
            )
            by_template.append(bool(text))
            texts.append(text or _extract_main_text(page, Template()))
        result_cols = {
            "text": pa.array(texts, pa.string()),
            "by_template": pa.array(by_template, pa.bool_()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **result_cols}
        )


def _extract_main_text(page: Page, template: Template) -> str:
    blocks = page.blocks_within(
        {
            _expand_to_headline(page, elem)
            for elem in _find_main_containers(page, template)
        }
    )
    return " ".join(
        block.text
        for block in blocks
        if block.token not in template.tokens and not _is_link_heavy(block)
    )


def _find_main_containers(page: Page, template: Template) -> list[Element]:
    """Return the non-empty containers that share the highest-scoring role.

    A container is ranked by the host's mean score if the template has one, and by its score in this page otherwise.
    """
    scores: Counter[Element] = Counter()
    for block, container, score in iter_container_scores(page):
        if block.token not in template.tokens:
            scores[container] += score
    # Prefer containers that the page explicitly marks up with <article> or <main>.
    candidates = [
        elem for elem in scores if elem.article or elem.tag in ("article", "main")
    ] or list(scores)
    best = max(
        candidates,
        key=lambda elem: template.slot_weights.get(elem.role, scores[elem]),
        default=None,
    )
    return [elem for elem in candidates if elem.role == best.role]


def _expand_to_headline(page: Page, container: Element) -> Element:
    """Expand an article body's container to its article element, or to an outer container with the headline."""
    if container.tag == "article":
        return container
    if container.article and container.article.tag == "article":
        return container.article
    outer = container.outer_frame
    return (
        outer if outer and outer.parent and outer in page.headline_frames else container
    )


def _is_link_heavy(block: TextBlock) -> bool:
    in_article = block.element.article and block.element.article.tag == "article"
    return (
        not in_article
        and block.element.tag != "h1"
        and block.n_prose < MIN_NON_LINK_RATIO * len(block.text)
    )
