"""Text normalisation."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_code(c: Column | str) -> Column:
    """Trim outer white space and upper-case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


@cache
def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, derived by a
    rule: a character maps to the first character of its compatibility
    decomposition when that decomposition is a plain ASCII letter followed
    by combining marks only."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        parts = unicodedata.normalize("NFKD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() \
                and all(unicodedata.combining(p) for p in parts[1:]):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


def normalise_name(c: Column | str) -> Column:
    """Person names compared without case, accents or extra spacing.

    Runs in the JVM: precomposed accented Latin letters are mapped to their
    base letter, separate combining marks are removed, then the text is
    lower-cased, trimmed and inner white space collapsed to one space."""
    col = F.col(c) if isinstance(c, str) else c
    base = F.regexp_replace(F.translate(col, *_accent_table()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(base), r"[\s\p{Z}]+", " "))


_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """'PlayerId' -> 'player_id', 'TeamAbbrev' -> 'team_abbrev'."""
    spaced = _CAMEL.sub("_", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()
