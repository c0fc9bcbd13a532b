"""WARC archive I/O: a ``writer`` that deduplicates payloads and a ``reader`` that splits files across tasks."""

from wheelsdown.llm.warc.reader import read_warc, resolve_revisits
from wheelsdown.llm.warc.writer import write_warc

__all__ = ["read_warc", "resolve_revisits", "write_warc"]
