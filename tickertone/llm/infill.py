"""Fill-in-the-middle training texts: cut a text in three and move the middle to the end.

A count of units (code points by default) and two cut places drawn from a hash of the
document's id give each row a pattern of its own, such as ``(.{12}+)(.{30}+)(.*+)``.  Its
counted groups are possessive, so a text is read once, without backtracking, and one
match finds prefix, middle and suffix together.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Every match of a count is held in memory, so whole blocks of units are counted first.
_BLOCK_UNITS = 64


def count_units(text: Column, unit: str = ".") -> Column:
    """How many ``unit`` matches, one right after the other, a text consists of."""
    block = f"(?:{unit}){{{_BLOCK_UNITS}}}+"
    rest = F.regexp_replace(text, rf"(?s)\A(?:{block})*+", "")
    blocks = F.regexp_count(text, F.lit(f"(?s){block}"))
    return (blocks.cast("bigint") * _BLOCK_UNITS + F.regexp_count(rest, F.lit(f"(?s){unit}"))).cast("bigint")


def cut_pattern(first: Column, second: Column, unit: str = ".") -> Column:
    """Pattern whose groups hold ``first`` units, the units up to ``second``, and the rest."""
    return F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), first, F.lit(f"}}+)((?:{unit}){{"), second - first,
                    F.lit(r"}+)(.*+)\z"))


def _draws(doc_id: Column, seed: int, n: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(n)]


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = ".") -> DataFrame:
    """Rearranged text of every document, as (doc_id, n, form, prefix_chars, middle_chars, output).

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: left as it is, with null lengths.  Texts that are
    null (taken as empty), empty, or hold one of the markers are always plain.  Draws depend on the
    doc_id and ``seed`` alone, so reruns agree and repeated rows are cut alike; a null doc_id is
    drawn as an empty one.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    drawn = documents.select("doc_id", text.alias("text"), count_units(text, unit).alias("n"),
                             *_draws(F.col("doc_id"), seed, 4))
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    plain = ((F.col("n") == 0) | (F.col("h3") % 100 >= 100 - plain_percent)
             | reduce(or_, [F.col("text").contains(marker) for marker in (PREFIX, SUFFIX, MIDDLE)]))
    placed = drawn.select(
        "doc_id", "text", "n", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
        F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    order = (F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
             .otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
    moved = F.col("form") != "plain"
    return placed.select(
        "doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(moved, F.regexp_replace("text", cut_pattern(F.col("first"), F.col("second"), unit), order))
        .otherwise(F.col("text")).alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given."""

    def back(opening: str, following: str, order: str) -> Column:
        return F.regexp_replace(output, rf"(?s)\A{opening}(.*?){following}(.*?){MIDDLE}(.*+)\z", order)

    return (F.when(form == "psm", back(PREFIX, SUFFIX, "$1$3$2"))
            .when(form == "spm", back(SUFFIX, PREFIX, "$2$3$1")).otherwise(output))
