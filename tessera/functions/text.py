"""Text keys for matching listings by name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, inner runs made one space,
    letters lower-cased.  Accents are kept.  Spark has no Unicode
    normalisation function, so this one runs as an Arrow-batched UDF."""
    return names.map(_name_key)
