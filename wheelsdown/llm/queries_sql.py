"""DuckDB SQL equivalents of a subset of ``wheelsdown.llm.queries``, run against views named after the tables."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
compared AS (
    SELECT *,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM compared
"""

NGRAM_COVERAGE_LIMITS = {3: 0.50, 4: 0.42, 5: 0.36, 6: 0.34, 8: 0.32, 10: 0.30}
NGRAM_COVERAGE_TEMPLATE = "coalesce(sum(length(word)) FILTER ({0} IN sizes) / sum(length(word)), 0) AS ngram_coverage_{0}"

DOCUMENT_QUALITY = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ngrams AS (
    SELECT row_no, place, unnest({list(NGRAM_COVERAGE_LIMITS)}) AS size, ahead
    FROM (SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) ahead
          FROM placed)
),
duplicated AS (
    SELECT row_no, place, size
    FROM ngrams
    WHERE len(ahead) >= size
    QUALIFY count(*) OVER (PARTITION BY row_no, ahead[:size]) > 1
),
covered AS (
    SELECT row_no, place, list(DISTINCT size) AS sizes
    FROM (SELECT row_no, unnest(range(place, place + size)) AS place, size FROM duplicated)
    GROUP BY ALL
),
by_words AS (
    SELECT row_no, count(word) AS n_words, coalesce(sum(length(word)), 0) AS word_chars,
           count(*) FILTER (3 IN sizes) AS n_repeat_words,
           {", ".join(map(NGRAM_COVERAGE_TEMPLATE.format, NGRAM_COVERAGE_LIMITS))}
    FROM texts LEFT JOIN placed USING (row_no) LEFT JOIN covered USING (row_no, place)
    GROUP BY row_no
),
lines AS (
    SELECT row_no, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS n_chars, count(*) AS n
    FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY row_no, line
),
by_lines AS (
    SELECT row_no, sum(if(n_chars > 0, n - 1, 0)) AS n_dup_lines,
           sum(if(n > 1, n * n_chars, 0)) / greatest(sum(n * n_chars), 1) AS line_coverage
    FROM lines
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND line_coverage <= 0.35
           {" ".join(f"AND ngram_coverage_{n} <= {limit}" for n, limit in NGRAM_COVERAGE_LIMITS.items())} AS kept,
       line_coverage, COLUMNS('ngram_coverage_')
FROM texts JOIN by_words USING (row_no) JOIN by_lines USING (row_no)
"""
