"""Column expressions used across the library; all run inside the JVM."""

from factorgrid.functions.numeric import (
    clip_values,
    guarded_divide,
    nan_to_null,
)
from factorgrid.functions.text import (
    extract_tag_text,
    format_statement_url,
    strip_characters,
)
from factorgrid.functions.payload import embedded_payload

__all__ = [
    "clip_values",
    "guarded_divide",
    "nan_to_null",
    "extract_tag_text",
    "format_statement_url",
    "strip_characters",
    "embedded_payload",
]
