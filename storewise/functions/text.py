"""Text folding for grouping spellings of the same name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_map() -> tuple[str, str]:
    """Letters of any script that decompose canonically into a letter and marks, and those
    letters.  Letters that do not decompose (such as ø or ß) are left alone."""
    src, dst = [], []
    for ch in map(chr, range(0xC0, 0x10000)):
        if unicodedata.decomposition(ch)[:1] not in ("", "<"):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()


def strip_accents(c: Column) -> Column:
    """Remove diacritics: precomposed letters to their base letter, and any
    separate combining mark dropped.  Runs as built-in expressions."""
    return F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}", "")


def trim_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_name(c: Column) -> Column:
    """Trim white space, lower-case and remove accents."""
    return strip_accents(F.lower(trim_whitespace(c)))
