"""Line filters and tokenizers as DataFrame-to-DataFrame transformations.

They take batch or streaming frames, keep the columns a caller names, and use
only ``explode``-family generators, so a plan keeps whole-stage code generation
and the optimizer can still prune columns beneath them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import DEFAULT_EXCLUDED_LINE, is_not_blank, is_not_line, words


def exclude_line(lines: DataFrame, line: str = DEFAULT_EXCLUDED_LINE, text: str = "text") -> DataFrame:
    """Drop every row whose whole text equals ``line`` exactly; NULL text stays."""
    return lines.where(is_not_line(text, line))


def drop_blank(lines: DataFrame, text: str = "text") -> DataFrame:
    """Drop NULL lines and lines with no character above U+0020."""
    return lines.where(is_not_blank(text))


def tokenize(
    lines: DataFrame,
    keep: Sequence[str] = (),
    text: str = "text",
    word: str = "word",
    pos: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per token of ``text``, with the ``keep`` columns of its line.

    ``pos`` names an optional column with the token's position in its line
    (from 0); ``weight`` names an optional constant BIGINT 1 column, the
    weighted-token form ``(word, 1)``.  NULL text yields no rows.
    """
    cols = [F.col(c) for c in keep]
    if pos is None:
        out = lines.select(*cols, F.explode(words(text)).alias(word))
    else:
        out = lines.select(*cols, F.posexplode(words(text)).alias(pos, word))
        out = out.withColumn(pos, F.col(pos).cast("int"))
    if weight is not None:
        out = out.withColumn(weight, F.lit(1).cast("bigint"))
    return out


def explode_lines(
    df: DataFrame,
    texts: str = "texts",
    keep: Sequence[str] = (),
    line_no: str | None = None,
    text: str = "text",
) -> DataFrame:
    """One row per element of the ``texts`` array; NULL elements stay as NULL lines.

    ``explode`` is used instead of flattening arrays of arrays, so one NULL
    line never hides the other lines of its list.
    """
    cols = [F.col(c) for c in keep]
    if line_no is None:
        return df.select(*cols, F.explode(texts).alias(text))
    out = df.select(*cols, F.posexplode(texts).alias(line_no, text))
    return out.withColumn(line_no, F.col(line_no).cast("int"))


def tokenize_arrays(df: DataFrame, texts: str = "texts", keep: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Tokens of every line of an array-of-lines column, as weighted tokens."""
    return tokenize(explode_lines(df, texts, keep), keep=keep, word=word, weight="frequency")


def adjacent_pairs(lines: DataFrame, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """One row per pair of neighbouring tokens within a line: first_word, second_word."""
    w = words(text)
    n = F.size(w)
    firsts = F.slice(w, F.lit(1), n - 1)
    seconds = F.slice(w, F.lit(2), n - 1)
    pairs = F.arrays_zip(firsts.alias("first_word"), seconds.alias("second_word"))
    cols = [F.col(c) for c in keep]
    out = lines.where(n > 1).select(*cols, F.explode(pairs).alias("p"))
    return out.select(*cols, F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word"))
