"""Column expressions that extract URL components. All return an empty string if the URL is null or lacks ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.documents import text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url_col: str = "url") -> Column:
    """Return the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return F.translate(
        F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url_col: str = "url") -> Column:
    return F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 2)


def extract_query(url_col: str = "url") -> Column:
    return F.regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 3)
