"""Find secrets in text: fixed patterns, and strings that nothing explains.

A string in a sensitive context is compressed together with what stands before
it and with a dictionary of usual code and identifiers.  What it adds to the
compressed size is its novelty.  Names, paths and repeated values add little; a
random key adds almost as much as random characters in its place, and is
reported.  Strings that adjoin one another, such as the lines of a private key,
share its context.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise
from math import log2
from random import Random
from string import ascii_letters, ascii_lowercase, digits, hexdigits

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "novel"]
MIN_LENGTH = 16
#: A string counts as random if it adds at least this share of what random characters of its alphabet add.
#: Those add about a byte each in a short string, and in a long one only the bits of the alphabet.
MIN_NOVELTY = 0.85
BEFORE = 160

_ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)
#: In a text without any of these, lower-cased, neither pattern can match.
_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SENSITIVE = ("passw", "secret", "token", "key", "auth", "credential", "bearer", "private", "signature", "session")
#: How far after a word of sensitive context a string may begin.
_REACH = 48
#: What may stand between adjoining strings: anything but words, also written line breaks.
_GAP = re.compile(r"(?:\\[nr]|[\W_]){0,%d}" % _REACH)
#: The last line of a key of several lines, when it is too short for a candidate.
_REST = re.compile(r"""(?:\\r|["' \t\r]){0,9}(?:\\n|\n)(?:\\[nr]|["'\s]){0,48}([A-Za-z0-9+/][A-Za-z0-9+/=]{0,%d})(?=["'\\]|[ \t\r]*$)""" % (MIN_LENGTH - 2), re.MULTILINE)
_CONTEXT = re.compile("|".join(_SENSITIVE), re.IGNORECASE | re.ASCII)

#: Usual code around settings and credentials, and parts of identifiers.
_DICTIONARY = """
import os from config import settings def get_client(self, request, response): return None
export PATH=/usr/local/bin:/usr/bin http://localhost:8080/api/v1/users https://www.example.com/index.html
Authorization: Bearer Content-Type: application/json "Accept": "text/html" private static final String
public class function const let var null true false undefined default example placeholder changeme
access_token refresh_token client_id client_secret api_key apikey secret_key private_key public_key session_id
username password passwd user_name database host port connection string value name type version timestamp
environment variable configuration development production test staging service account manager controller
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx
""".encode()

#: Plain English, to learn which letters follow each other in words.
_ENGLISH = """
the and that have with this from they would there their what about which when make like time just know take people into year
your good some could them other than then look only come over think also back after work first well even want because these give most
number group problem point company question system program government important information national development management
service against during without between another different following experience education community organization knowledge
available application performance technology environment background understanding relationship responsibility
"""
#: Bits that a letter takes on average, given the one before it.  Words take about 4, random letters 5.8.
MAX_WORD_BITS = 4.8

#: Letters that are no hex digits.
_BEYOND_HEX = set(ascii_letters) - set(hexdigits)
#: Random characters of an alphabet stand for longer strings too: the cost of each hardly changes from here.
_NOISE = 4096


@cache
def _noise(alphabet: str) -> str:
    return "".join(Random(0).choices(alphabet, k=_NOISE))


@cache
def _pair_bits() -> dict[str, float]:
    runs = re.findall("[a-z]+", (_DICTIONARY.decode() + _ENGLISH).lower())
    pairs = Counter(a + b for run in runs for a, b in pairwise(run))
    before = Counter(a for run in runs for a in run[:-1])
    return {a + b: -log2((pairs[a + b] + 0.2) / (before[a] + 0.2 * 26)) for a in ascii_lowercase for b in ascii_lowercase}


def is_name(text: str) -> bool:
    """Whether a string consists of numbers and words: runs of letters that are
    short, or in which the letters follow each other as in English."""
    bits = _pair_bits()
    for part in re.split("[^A-Za-z0-9]+", text):
        if part.isdigit() or len(part) < MIN_LENGTH and part.isalpha() or not part:
            continue
        if not part.isalpha() or sum(bits[a + b] for a, b in pairwise(part.lower())) > MAX_WORD_BITS * (len(part) - 1):
            return False
    return True


def _alphabet(text: str) -> str:
    """All characters of the kinds that occur in ``text``."""
    held = set(text)
    letters = "abcdef" if held.isdisjoint(_BEYOND_HEX) else ascii_lowercase
    kinds = [letters, letters.upper(), digits]
    return "".join([*(k for k in kinds if not held.isdisjoint(k)), *sorted(held.intersection("+/_=-"))])


class SecretFinder:
    """Spans ``(kind, begin, stop)`` of one text, in characters, stop exclusive."""

    def __init__(self) -> None:
        primed = zstandard.ZstdCompressionDict(_DICTIONARY, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.squeeze = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False).compress

    def novelty(self, before: str, text: str) -> float:
        """Compressed bytes that ``text`` adds to what stands before it, per character."""
        known = before.encode()
        return (len(self.squeeze(known + text.encode())) - len(self.squeeze(known))) / len(text)

    def is_random(self, text: str, m: re.Match) -> bool:
        """Names explain themselves; any other string is weighed."""
        if is_name(m[0]):
            return False
        before = text[max(0, m.start() - BEFORE):m.start()]
        found = self.novelty(before, m[0])
        return found >= MIN_NOVELTY or found >= MIN_NOVELTY * self.novelty(before, _noise(_alphabet(m[0]))[:len(m[0])])

    def find(self, text: str) -> list[tuple[str, int, int]]:
        lower = text.lower()
        spans = []
        if any(word in lower for word in _ASSIGNED):
            spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
        if "AKIA" in text:
            spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
        if not any(word in lower for word in _SENSITIVE):
            return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
        ordered = sorted(s[1:] for s in spans)
        begins, stops = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))
        # Contexts and candidates are walked in step, so time grows with the length of the text.
        # An adjoining candidate that explains itself but holds a context is left to that one.
        at, left, m = 0, -1, _CANDIDATE.search(text)
        for context in _CONTEXT.finditer(text):
            at = max(at, context.end())
            while m and (m.start() <= context.end() + _REACH or m.start() != left and _GAP.fullmatch(text, at, m.start())):
                if m.start() >= at:
                    before = bisect_right(begins, m.start())
                    adjoins = m.start() > context.end() + _REACH
                    if not (before and stops[before - 1] >= m.end()):
                        if self.is_random(text, m):
                            spans.append(("novel", *m.span()))
                            if adjoins and (rest := _REST.match(text, m.end())):
                                spans.append(("novel", *rest.span(1)))
                        elif adjoins and _CONTEXT.search(text, m.start(), m.end()):
                            left = m.start()
                            break
                    at = m.end()
                m = _CANDIDATE.search(text, at)
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("begin", T.IntegerType()).add("stop", T.IntegerType()))


@F.pandas_udf(_SPANS)
def find_secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Secrets of each whole text: an array of kind, begin and stop (characters,
    stop exclusive), by begin.  Null and empty texts have none.

    ``assign``: a value of at least 12 characters given to a password, secret,
    token or API key; ``access``: an access key id; ``hex``: at least 16 hex
    digits; ``novel``: another string of at least 16 characters that does not
    compress and is no name made of words.  It begins at most 48 characters after
    a word such as "key", or adjoins a string that does."""
    finder = SecretFinder()
    for batch in texts:
        yield pd.Series([[{"kind": k, "begin": a, "stop": b} for k, a, b in finder.find(t or "")] for t in batch], dtype=object)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with ``mask`` in place of each secret.
    Overlapping spans give one mask.  Other texts stay as they are."""

    @F.pandas_udf(T.StringType())
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder()
        for batch in texts:
            yield pd.Series([t if not t else _masked(t, finder.find(t), mask) for t in batch], dtype=object)

    return docs.withColumn(text_col, masked(text_col))


def _masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    out, at = [], 0
    for _, begin, stop in spans:
        if begin >= at:
            out += [text[at:begin], mask]
        at = max(at, stop)
    return "".join([*out, text[at:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.stop)), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, counted by kind and listed as kind:begin:stop."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", find_secrets("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(_listed(F.filter("found", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
                       _listed(F.col("found")).alias("spans"), count("novel"))
