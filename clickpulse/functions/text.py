"""String and array expressions for delimited log fields.

Patterns anchor the end of the text with ``\\z``: in Java regular expressions
``$`` also matches just before a final line terminator, so ``$`` would treat
``"12\\r"`` as ending in digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    if "\\E" in sep:
        return "".join(f"\\x{{{ord(ch):x}}}" for ch in sep)
    return f"\\Q{sep}\\E"


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator the way log producers' ``String.split`` does.

    Trailing empty items are dropped, so ``'a,,b,,'`` gives ``[a, '', b]``; an
    empty string gives ``['']`` and a string of only separators gives ``[]``.
    Empty items between separators are kept.  NULL stays NULL.
    """
    c = _col(c)
    pattern = literal_regex(sep)
    # Trimming takes time in proportion to the text; the pattern, for longer separators,
    # looks again from each separator of a run.
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(c) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def field_at(arr: Column | str, i: int, marker: str | None = None) -> Column:
    """0-based element ``i`` of an array, NULL when absent or equal to ``marker``."""
    value = F.get(_col(arr), i)
    return value if marker is None else F.nullif(value, F.lit(marker))


def null_if_marker(c: Column | str, marker: str) -> Column:
    """NULL where the text equals the producer's absent marker (``-1``, ``null``)."""
    return F.nullif(_col(c), F.lit(marker))


def strip_one_trailing(c: Column | str, suffix: str) -> Column:
    """Remove one occurrence of ``suffix`` at the end of the text."""
    return F.regexp_replace(_col(c), f"(?:{literal_regex(suffix)})\\z", "")
