"""PII detection (``entities``, ``names``), surrogate generation (``surrogates``) and replacement (``texts``)."""

from wheelsdown.llm.pii.texts import replace_personal_data

__all__ = ["replace_personal_data"]
