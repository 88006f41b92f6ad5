"""String expressions for statement markup and master-list names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_tag_text(c) -> Column:
    """Text after the first ``>`` up to the next ``<`` or ``>``.

    ``<a href='x'>Revenue</a>`` gives ``Revenue``; a value without any
    ``>`` gives null; ``<b><a>X</a></b>`` gives the empty string because
    the second tag starts right after the first ``>``.
    """
    after_first = F.get(F.split(_col(c), ">"), 1)
    return F.get(F.split(after_first, "<"), 0)


def strip_characters(c, characters: str) -> Column:
    """Delete every occurrence of each character in ``characters``."""
    return F.translate(_col(c), characters, "")


def format_statement_url(base: str, ticker, comp_name) -> Column:
    """Address of a company's quarterly income-statement page.

    The text is concatenated as is, without escaping, so the address holds
    exactly the ticker and name the master list gives.
    """
    return F.concat(
        F.lit(base.rstrip("/") + "/"), _col(ticker), F.lit("/"), _col(comp_name),
        F.lit("/income-statement?freq=Q"),
    )
