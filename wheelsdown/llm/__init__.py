"""Operators that turn crawled pages and raw documents into training data for language models.

All operators follow these conventions:

- Documents are rows with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``. Ids may be null or
  duplicated: each row is processed based on its own text, and null text is treated as an empty string.
- An operator reads only the columns it documents and ignores any others. If it accepts ``keep``, those columns are
  passed through to the output; on a name collision, the output column takes precedence.
- An empty input produces an empty output with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
