"""Unicode helpers for words.

Spark SQL has no normalization, so :func:`nfc` is a vectorized pandas UDF,
meant to run on a vocabulary after counts have collapsed the token stream.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w))


def nfc(word: Column | str) -> Column:
    """``word`` in Unicode normalization form NFC; case is not changed."""
    return _nfc(F.col(word) if isinstance(word, str) else word)


def fold_case(word: Column | str) -> Column:
    """``word`` with every character mapped by the Unicode default lower-case mapping."""
    word = F.col(word) if isinstance(word, str) else word
    # Sigma has a form of its own at a word's end; mapping it first keeps that rule out.
    return F.lower(F.translate(word, "Σ", "σ"))
