"""Cutting the embedded statement data out of a saved web page.

A statement page carries its figures in a script variable::

    var originalData = [ {...}, {...} ];
    var source = "...";

The payload is the text after the last ``originalData =`` up to the next
``var `` (or the end of the page) with every ``;`` removed.  Cutting and
checking run in the JVM.  Spark's JSON reader accepts trailing text after a
complete value, so a payload is checked as the first element of an array whose
second element is known.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "originalData ="
NEXT_DECLARATION = "var "

RECORDS = "array<map<string,string>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def embedded_payload(html) -> Column:
    """The payload text of a page, or null when the marker is absent."""
    h = F.col(html) if isinstance(html, str) else html
    after_last = F.substring_index(h, MARKER, -1)
    cut = F.substring_index(after_last, NEXT_DECLARATION, 1)
    return F.when(F.instr(h, MARKER) > 0, F.translate(cut, ";", ""))


def is_record_array(payload: Column) -> Column:
    """Whether a payload is strict JSON and an array of objects; false for null."""
    objects = F.forall(F.from_json(payload, RECORDS, STRICT), lambda record: record.isNotNull())
    return is_single_value(payload) & F.coalesce(objects, F.lit(False))


def has_only_text_values(payload: Column) -> Column:
    """Whether all values of an array of objects are strings.

    With every string literal cut down to a letter, another kind of value is
    what follows a colon and isn't that letter.
    """
    return ~F.regexp_replace(payload, STRING_LITERAL, "s").rlike(r":\s*[^s\s]")


def read_records(payload: Column) -> Column:
    """The objects of a payload as maps of text; of a repeated key the last value counts."""
    return F.transform(F.from_json(payload, RECORDS, STRICT), last_values)


def last_values(record: Column) -> Column:
    """A parsed object with one entry per key, the last one; null stays null."""
    keys = F.map_keys(record)
    last = F.filter(F.map_entries(record), lambda entry, i: ~F.array_contains(
        F.slice(keys, i + 2, F.size(keys)), entry["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(record)


def is_single_value(payload: Column) -> Column:
    """Whether a payload is one strict JSON value with nothing behind it; false for null."""
    mark = F.sha2(payload, 256)
    parts = F.from_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))
