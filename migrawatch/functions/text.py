"""Column helpers for cleaning, scrubbing and measuring text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from migrawatch.functions.paths import col_

REDACTED = "[REDACTED]"

# ANSI escape sequences: CSI (ESC [ digits-or-; final letter), SS3 (ESC O
# letter) and any other two-character escape (ESC and one character other
# than [ and ESC).
ANSI_PATTERN = r"\x1b\[[0-9;]*[A-Za-z]|\x1bO[A-Za-z]|\x1b[^\[\x1b]"

# What is trimmed at both ends of a cleaned value: Unicode white space,
# control characters below U+0020 and DEL.
_EDGE = r"[\p{Z}\x{0085}\x00-\x1f\x7f]"

# Unicode white space: the Z categories, ASCII tab to carriage return and NEL.
_SPACE = r"[\p{Z}\x{0085}\t\n\x0B\f\r]"

# ASCII white space as the properties reader and most patterns use it.
WS = r"[ \t\n\x0B\f\r]"


def strip_ansi(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), ANSI_PATTERN, "")


def trim_edges(c: Column | str) -> Column:
    """Trim Unicode white space, control characters and DEL at both ends."""
    return F.regexp_replace(col_(c), rf"^{_EDGE}+|{_EDGE}+$", "")


def clean_value(c: Column | str) -> Column:
    """Remove ANSI sequences, then trim the edges."""
    return trim_edges(strip_ansi(c))


def trim_ws(c: Column | str) -> Column:
    """Trim white space (Unicode aware) at both ends, keeping the inside."""
    return F.regexp_replace(col_(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def null_if_empty(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def scrub(text: Column | str, secrets: Column | str, min_bytes: int = 1) -> Column:
    """Replace each secret of the ordered list by ``[REDACTED]``, in list order.

    Each replacement works on the result of the previous one. Empty (or, with
    ``min_bytes``, short) and null secrets are skipped; a null text stays null.
    """
    t = col_(text)
    return F.aggregate(
        F.coalesce(col_(secrets), F.array().cast("array<string>")),
        t,
        lambda acc, s: F.when(
            s.isNull() | (F.octet_length(s) < F.lit(min_bytes)), acc
        ).otherwise(F.replace(acc, s, F.lit(REDACTED))),
    )


def count_occurrences(text: Column | str, needle: Column | str) -> Column:
    """Literal, case-sensitive, non-overlapping occurrences, left to right.

    ``replace`` removes exactly those occurrences, so the length lost divided
    by the needle's length is their number. Null text holds none.
    """
    t, n = col_(text), col_(needle)
    removed = F.length(t) - F.length(F.replace(t, n, F.lit("")))
    return F.coalesce((removed / F.length(n)).cast("long"), F.lit(0).cast("long"))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes; null stays null."""
    return F.sha2(F.encode(col_(c), "UTF-8"), 256)


def utf8_length(c: Column | str) -> Column:
    return F.octet_length(col_(c)).cast("long")


def redact_credentials(url: Column | str) -> Column:
    """Replace the text between ``://`` and the next ``@`` by ``<redacted>``."""
    return F.regexp_replace(col_(url), r"^(.*?://)[^@]*@", "$1<redacted>@")
