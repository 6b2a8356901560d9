"""Version text: normalising, validating and comparing release versions.

Versions are handled the way the installer handles them: a leading ``v`` is
normalised, and two versions compare numerically by major, then minor, then
patch, ignoring anything after a hyphen.  This is deliberately *not* SemVer:
``5.1.0-beta`` and ``5.1.0`` compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid version: "v", three dot-separated decimal parts (each "0" or 1-9
# digits without a leading zero), optionally "-" and anything.  ``(?s)`` lets the
# suffix hold any character and ``\z`` anchors at the true end, so a trailing
# CR or LF makes the text invalid.
VALID_VERSION = r"(?s)^v(0|[1-9][0-9]{0,8})\.(0|[1-9][0-9]{0,8})\.(0|[1-9][0-9]{0,8})(-.*)?\z"

# Second whitespace-separated field of a banner's first line; spaces, tabs and
# LF separate fields, a CR stays part of the field.
BANNER_FIELD = r"^[ \t]*[^ \t\n]+[ \t]+([^ \t\n]+)"


def normalize_version(text: Column) -> Column:
    """``v`` plus the text with at most one leading lower-case ``v`` removed."""
    return F.concat(F.lit("v"), F.regexp_replace(text, "^v", ""))


def banner_version(banner: Column) -> Column:
    """The installed version a banner reports, or null for a null banner."""
    return normalize_version(F.regexp_extract(banner, BANNER_FIELD, 1))


def is_valid(version: Column) -> Column:
    """True/false for a version text; null for null."""
    return version.rlike(VALID_VERSION)


def part(version: Column, index: int) -> Column:
    """Major (1), minor (2) or patch (3) as an int, null unless valid."""
    return F.when(is_valid(version), F.regexp_extract(version, VALID_VERSION, index).cast("int"))


def version_key(version: Column) -> Column:
    """A struct (major, minor, patch) that orders versions; null unless valid."""
    return F.when(
        is_valid(version),
        F.struct(
            F.regexp_extract(version, VALID_VERSION, 1).cast("int").alias("major"),
            F.regexp_extract(version, VALID_VERSION, 2).cast("int").alias("minor"),
            F.regexp_extract(version, VALID_VERSION, 3).cast("int").alias("patch"),
        ),
    )


def leading_major(version: Column) -> Column:
    """The integer between the leading ``v`` and the first ``.``, hyphen suffix
    ignored; null when that text is not an integer."""
    digits = F.substring_index(F.substring_index(F.regexp_replace(version, "^v", ""), "-", 1), ".", 1)
    return F.when(digits.rlike(r"^[0-9]{1,9}\z"), digits.cast("int"))
