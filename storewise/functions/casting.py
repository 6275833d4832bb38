"""Text-to-type casts for raw exports.

* strict:  cast directly (ANSI), so NULL stays NULL, surrounding white space is
  ignored by the parser, and blank or unparsable text fails the job.
* guarded: trim spaces (U+0020 only), turn blank text into NULL, then cast; text
  that still does not parse fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_text(c) -> Column:
    """Trim spaces; blank or NULL becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def guarded(c, to: str) -> Column:
    return guarded_text(c).cast(to)


def strict(c, to: str) -> Column:
    return _col(c).cast(to)
