"""Text expressions: clean-up, camel-case words, padding, literal replacement, markers.

Every function returns a native Column expression, so the work stays in generated JVM
code; no Python UDF is involved.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Camel-case word: a run of capitals that ends the text (or stands before a final line
# feed), or a run of capitals followed by a run of lower-case letters. (?d) limits `$`
# to line feeds, so a final carriage return does not count as the end.
CAMEL_WORD_PATTERN = r"(?d)([A-Z]+$|[A-Z]+[a-z]+)"

# A word whose letters never decrease: any number of a's, then b's, ..., then z's.
ALPHABETICAL_PATTERN = "^" + "".join(f"{c}*" for c in string.ascii_lowercase) + r"\z"

# White space that separates word tokens: space, tab, carriage return, line feed.
TOKEN_SEPARATOR_PATTERN = r"[ \t\r\n]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """Escape ``literal`` so that Java and RE2 regexes match it character for character.

    Every ASCII punctuation character is backslash-escaped; letters, digits, white space
    and non-ASCII characters stand for themselves. Unlike ``\\Q...\\E`` this works for
    literals that contain ``\\E``.
    """
    return "".join("\\" + ch if ch in string.punctuation else ch for ch in literal)


def quote_replacement(literal: str) -> str:
    """Escape ``$`` and backslash so a Java regex replacement inserts ``literal`` as is."""
    return literal.replace("\\", "\\\\").replace("$", "\\$")


def strip_newlines(c: str | Column) -> Column:
    """Replace each line feed with a space; carriage returns stay; NULL stays NULL."""
    return F.translate(_col(c), "\n", " ")


def split_camel_case(c: str | Column) -> Column:
    """Capitalised words of a camel-case text joined by single spaces.

    ``BlueRiverV`` gives ``Blue River V``, ``ABCNews`` gives ``ABCNews``, ``ABC18`` gives
    the empty text, ``tipOfDay`` gives ``Of Day``. NULL stays NULL.
    """
    return F.array_join(F.regexp_extract_all(_col(c), F.lit(CAMEL_WORD_PATTERN), 1), " ")


def zero_pad(c: str | Column, width: int = 4) -> Column:
    """Left-pad with ``0`` to ``width`` characters, never cutting longer values.

    Every character counts: ``' 12'`` gives ``'0 12'`` and ``'-5'`` gives ``'00-5'``; the
    empty text gives all zeros; NULL stays NULL.
    """
    col = _col(c)
    return F.lpad(col, F.greatest(F.lit(width), F.length(col)), "0")


def replace_many(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered, case-insensitive literal replacements, each to the previous output.

    Matching ignores case letter by letter, accented letters included (``(?iu)``). Both
    the search text and the replacement are literal, so ``.``, ``$`` and backslashes mean
    themselves; an empty replacement deletes. A repeated search text keeps its first
    position and takes its last replacement. An empty search text is rejected.

    The rules are applied with ``aggregate`` over an array of (pattern, replacement) pairs,
    so the expression stays shallow however many there are.
    """
    merged: dict[str, str] = {}
    for old, new in rules:
        if old is None or old == "":
            raise ValueError("a replacement rule needs a non-empty search text")
        merged[old] = "" if new is None else new
    col = _col(c)
    pairs = [("(?iu)" + quote_regex(old), quote_replacement(new)) for old, new in merged.items()]
    if not pairs:
        return col
    table = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(r).alias("r")) for p, r in pairs])
    return F.aggregate(table, col, lambda acc, rule: F.regexp_replace(acc, rule["p"], rule["r"]))


def marker_count(c: str | Column, marker: str) -> Column:
    """Non-overlapping occurrences of a literal marker; NULL for NULL text."""
    if not marker:
        raise ValueError("marker must be non-empty")
    col = _col(c)
    return ((F.length(col) - F.length(F.replace(col, F.lit(marker), F.lit(""))))
            / F.lit(len(marker))).cast("bigint")


def extract_blocks(c: str | Column, start: str, end: str) -> Column:
    """Array of blocks that run from a start marker up to the next end marker.

    The block includes the start marker and excludes the end marker; the search for the
    next block resumes after that end marker. A start with no later end gives no block.
    """
    pattern = "(?s)(" + quote_regex(start) + ".*?)" + quote_regex(end)
    return F.regexp_extract_all(_col(c), F.lit(pattern), 1)


def is_alpha_word(c: str | Column) -> Column:
    """True when the lower-cased word is non-empty and only letters ``a`` to ``z``."""
    return F.coalesce(F.lower(_col(c)).rlike(r"^[a-z]+\z"), F.lit(False))


def is_alphabetical(c: str | Column) -> Column:
    """True when the letters of the lower-cased word never decrease (repeats allowed);
    NULL when the word is not purely alphabetic."""
    low = F.lower(_col(c))
    return F.when(is_alpha_word(c), low.rlike(ALPHABETICAL_PATTERN))


def strip_wrapper(c: str | Column, prefix_len: int, missing: Sequence[str] = ("", "None")) -> Column:
    """Text of a printed object: drop the first ``prefix_len`` characters and the last one.

    NULL and the ``missing`` texts give NULL, and so does an empty remainder.
    """
    col = _col(c)
    stripped = F.when(F.length(col) > prefix_len + 1,
                      F.substring(col, F.lit(prefix_len + 1), F.length(col) - F.lit(prefix_len + 1)))
    return F.when(col.isNull() | col.isin(list(missing)), F.lit(None).cast("string")).otherwise(stripped)


def clean_people(a: str | Column, b: str | Column, prefix_len: int = 19) -> Column:
    """Names of two printed people joined by a comma, skipping missing ones.

    Each value loses its ``prefix_len``-character prefix and its last character; NULL,
    empty and ``None`` are missing. Both missing gives the empty text.
    """
    return F.concat_ws(",", strip_wrapper(a, prefix_len), strip_wrapper(b, prefix_len))


def tokens(c: str | Column) -> Column:
    """Array of non-empty pieces between runs of space, tab, carriage return or line feed."""
    return F.filter(F.split(_col(c), TOKEN_SEPARATOR_PATTERN, -1), lambda t: t != F.lit(""))


def grep_lines(df: DataFrame, text_col: str, include: str, exclude: str | None = None,
               keep: Sequence[str] = ()) -> DataFrame:
    """Lines of ``text_col`` that contain ``include`` and lack ``exclude`` (both literal,
    case-sensitive), numbered from 1.

    Lines are split at every line feed: a carriage return before it stays at the end of
    its line, and a final line feed leaves a last empty line. NULL texts give no rows.
    """
    lines = df.select(*keep, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "line"))
    cond = F.col("line").contains(include)
    if exclude is not None:
        cond = cond & ~F.col("line").contains(exclude)
    return lines.where(cond).select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
