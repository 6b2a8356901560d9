"""Parsing captured HTTP responses of a release API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status code: the three digits after the first run of spaces or tabs on
# the first line.  With several header blocks the first line, so the first
# block, decides.
STATUS_LINE = r"^[^ \t\n]*[ \t]+([0-9]{3})(?![0-9])"

# Leading header blocks: each starts with "HTTP/" and ends at a blank CRLF line.
HEADER_BLOCKS = r"(?s)^(?:HTTP/.*?\r\n\r\n)+"


def http_status(raw: Column) -> Column:
    """Status code as an int; null when the first line lacks one.  Only the
    first line is handed to the regex engine, not the whole response."""
    return F.regexp_extract(F.substring_index(raw, "\n", 1), STATUS_LINE, 1).try_cast("int")


def response_body(raw: Column) -> Column:
    """The text after all leading header blocks.

    Most responses have one block, which ends at the first blank CRLF line, so
    a plain search finds the body.  Only if the rest still starts with "HTTP/"
    (more blocks, or one without an end) is the text matched against the pattern.
    """
    end = F.instr(raw, "\r\n\r\n")
    start = F.when(raw.startswith("HTTP/") & (end > 0), end + 4).otherwise(1)
    maybe_more = F.substring(raw, start, F.lit(5)) == "HTTP/"
    return (F.when(maybe_more, F.regexp_replace(raw, HEADER_BLOCKS, ""))
            .otherwise(F.substring(raw, start, F.lit(2**31 - 1))))


def top_level_string(body: Column, key: str) -> Column:
    """A top-level JSON field of the body; null if the body is not exactly one
    JSON object or the key is absent or null.  Nested keys of the same name do
    not count.

    The parser stops at the end of a list, whatever follows.  So the body is put into a list before
    a closing object that holds the body's hash.  Only if exactly these two are read was the whole body one object."""
    strict = {"allowSingleQuotes": "false", "allowUnescapedControlChars": "true"}
    hashed = F.xxhash64(body).cast("string")
    closed = F.concat(F.lit("["), body, F.lit(',{"_end":"'), hashed, F.lit('"}]'))
    objects = F.from_json(closed, f"array<struct<{key}:string,_end:string>>", strict)
    # As the only entry of an array the result is parsed once, however often it is looked at.
    whole = F.filter(F.array(objects), lambda o: (F.size(o) == 2) & (F.get(o, F.lit(1))["_end"] == hashed))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))[key]
