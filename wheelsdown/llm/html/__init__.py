"""Main-text extraction: tokenize pages (``tokens``), deduce host templates (``templates``), extract text (``slots``)."""

from wheelsdown.llm.html.slots import extract_main_text
from wheelsdown.llm.html.templates import deduce_templates

__all__ = ["deduce_templates", "extract_main_text"]
