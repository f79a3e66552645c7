"""Fill-in-the-middle examples: a text's middle moves behind its prefix and suffix.

A text is a run of units, lines by default.  Two cuts between units, drawn from a hash of
the document's id, give prefix, middle and suffix.  One regular expression for each row does
the cutting: possessive groups that repeat the unit as often as the cuts say capture the
parts, and the replacement puts them in their new order with a marker before each.
Possessive repeats never give back what they matched, so a match takes time in proportion
to the text and no stack, however many units there are.

Everything is a column expression that runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = r"[^\n]*\n|[^\n]+"

#: Replacements by form, for the groups prefix, middle and suffix: middle last, with the prefix or the suffix first.
ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of 8 hex digits as a number from 0 to 2**32 - 1."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int, unit: str = LINE, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units in a text.  ``form`` is ``psm`` (prefix first), ``spm`` (suffix
    first) or ``plain``; a plain row's output is its text.  Empty texts and those that hold
    a marker are plain, and so are all but ``percent`` of the rest.  A null text is empty.
    The same id and seed always give the same cuts, so repeated rows give equal ones; a
    null id counts as an empty one.  Columns of ``docs`` with the new names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (_draw(digest, 2) % 100 >= percent), "plain")
            .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    counted = docs.withColumns({"n": F.regexp_count(text, F.lit(unit)).cast("long"), "form": form})

    cuts = [_draw(digest, k) % (F.col("n") + 1) for k in (0, 1)]
    first, last = F.least(*cuts), F.greatest(*cuts)
    # Groups: prefix, middle and suffix.
    pattern = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), first.cast("string"), F.lit(rf"}}+)((?:{unit}){{"), (last - first).cast("string"), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "spm", ORDERS["spm"]).otherwise(ORDERS["psm"])
    cut = F.col("form") != "plain"
    moved = counted.withColumn("output", F.when(cut, F.regexp_replace(text, pattern, order)).otherwise(text))

    # The text holds no marker, so each stands in the output once.
    def place(marker: str) -> Column:
        return F.locate(marker, F.col("output")).cast("long")

    prefix_end = F.when(F.col("form") == "psm", place(SUFFIX)).otherwise(place(MIDDLE))
    return moved.withColumns({
        "prefix_chars": F.when(cut, prefix_end - place(PREFIX) - len(PREFIX)),
        "middle_chars": F.when(cut, F.length("output") - place(MIDDLE) - len(MIDDLE) + 1)})


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    back = {"psm": rf"(?s)\A{PREFIX}(?<p>.*){SUFFIX}(?<s>.*){MIDDLE}(?<m>.*)\z", "spm": rf"(?s)\A{SUFFIX}(?<s>.*){PREFIX}(?<p>.*){MIDDLE}(?<m>.*)\z"}
    whole = F.lit("${p}${m}${s}")
    return (F.when(form == "psm", F.regexp_replace(output, F.lit(back["psm"]), whole))
            .when(form == "spm", F.regexp_replace(output, F.lit(back["spm"]), whole)).otherwise(output))
