"""Reading published digest files the way the installer reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_SUFFIX = ".dgst"

# A digest body that only says the file is missing.
NOT_FOUND = "Not Found"


def archive_path(digest_path: Column) -> Column:
    """The path a digest describes: its own path without the final ``.dgst``."""
    return F.regexp_replace(digest_path, r"\.dgst\z", "")


def strip_trailing_lf(text: Column) -> Column:
    return F.regexp_replace(text, r"\n+\z", "")


def is_unverifiable(body: Column) -> Column:
    """True when the body, without trailing LF characters, is ``Not Found``."""
    return strip_trailing_lf(body) == F.lit(NOT_FOUND)


def expected_sha256(body: Column) -> Column:
    """The expected SHA-256 text: for every line containing ``256=``, the text
    after its first ``= `` up to the next ``= ``; joined with LF, trailing LF
    removed.  No trimming or case folding, so the comparison stays exact."""
    lines = F.filter(F.split(body, "\n"), lambda line: line.contains("256="))
    values = F.transform(lines, lambda line: F.split_part(line, F.lit("= "), F.lit(2)))
    return strip_trailing_lf(F.array_join(values, "\n"))
