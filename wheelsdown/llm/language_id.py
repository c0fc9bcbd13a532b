"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

import string
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    get,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wheelsdown.llm.batches import compute_text_metrics
from wheelsdown.llm.corpus import ID_COLUMNS
from wheelsdown.schema import DataError
from wheelsdown.sources.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 500
COMPRESSION_LEVEL = 5

# Digits, punctuation and line breaks reflect a text's formatting more than its language.
IGNORED_BYTES = (string.digits + string.punctuation).encode()
WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def fit_dictionaries(
    labelled_df: DataFrame, sample_texts: int = 400, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary from ``text`` for each value of ``lang``.

    The sample is bounded: for each language, the ``sample_texts`` distinct texts with the smallest hashes each
    contribute ``excerpt_chars`` characters from their middle. Duplicates therefore count once, and the result does not
    depend on ids or row order. Rows with a null language or no letters are ignored. Raises ``DataError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = valid_df.select("lang", "text", xxhash64("text").alias("draw"))
    # The n-th smallest per-bucket minimum is a close upper bound on the n-th smallest hash. Bucketing avoids sending
    # all rows of a language to a single task.
    minima = texts.groupBy("lang", pmod("draw", lit(4 * sample_texts))).agg(
        F.min("draw").alias("draw")
    )
    threshold = get(sort_array(collect_list("draw")), sample_texts - 1)
    thresholds = checkpoint(minima.groupBy("lang").agg(threshold.alias("cut_off")))
    n_languages = thresholds.count()
    if n_languages > MAX_LANGUAGES:
        raise DataError(
            f"found {n_languages} languages, expected at most {MAX_LANGUAGES}"
        )

    sample = texts.join(broadcast(thresholds), "lang").filter(
        "cut_off IS NULL OR draw <= cut_off"
    )
    excerpt_start = greatest(lit(1), ((length("text") - excerpt_chars) / 2).cast("int"))
    excerpt = struct(
        "draw", substring("text", excerpt_start, excerpt_chars).alias("text")
    )
    sorted_excerpts = F.slice(sort_array(collect_set(excerpt)), 1, sample_texts)["text"]
    contents = sample.groupBy("lang").agg(array_join(sorted_excerpts, " ")).collect()
    return {lang: _normalize(pa.array([content]))[0] for lang, content in contents}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Identify each document's language by compressing its full text with every dictionary.

    Returns one row per input row, without a shuffle:

    - ``closest_lang``: the language with the smallest compressed size; ties go to the first in sort order.
    - ``margin``: the relative size reduction over the runner-up, from 0 to 1. It is 1 if there is only one language.
    - ``accepted_lang``: ``closest_lang``, or ``und`` if the margin is below ``min_margin``.

    If the text is null or has no letters, or ``dictionaries`` is empty, both languages are ``und`` and the margin is 0.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    output_types = {
        "closest_lang": "string",
        "margin": "double",
        "accepted_lang": "string",
    }
    return compute_text_metrics(
        docs, partial(_identify_batch, broadcast_dicts, min_margin), output_types, keep
    )


def _normalize(texts: pa.Array) -> list[bytes]:
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [text.translate(WHITESPACE_TO_SPACE, IGNORED_BYTES) for text in lowered]


def _compressed_sizes(texts: Sequence[bytes], dict_content: bytes) -> list[int]:
    # Omit the magic number, content size and checksum so that frame overhead barely affects the comparison.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return [len(compressor.compress(b" %b " % text)) for text in texts]


def _identify_batch(
    dictionaries: Broadcast, min_margin: float, texts: pa.Array
) -> dict[str, np.ndarray]:
    closest = np.full(len(texts), UNDETERMINED, object)
    margin = np.zeros(len(texts))
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").fill_null(False)
    )
    if dictionaries.value and len(valid_indices):
        normalized = _normalize(texts.take(valid_indices))
        sizes = np.array(
            [
                _compressed_sizes(normalized, content)
                for content in dictionaries.value.values()
            ]
        )
        closest[valid_indices] = np.array(list(dictionaries.value), object)[
            sizes.argmin(axis=0)
        ]
        smallest, *larger = np.sort(sizes, axis=0)
        margin[valid_indices] = 1 - smallest / larger[0] if larger else 1.0
    accepted = np.where(margin >= min_margin, closest, UNDETERMINED)
    return {"closest_lang": closest, "margin": margin, "accepted_lang": accepted}
