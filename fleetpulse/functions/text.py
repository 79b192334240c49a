"""Text normalisation of dashboard warning-light codes.

Codes arrive in several spellings: lower case, padded, title case with spaces, or full-width
Unicode letters. The canonical code is Unicode NFKC, trimmed, upper-cased, with every inner run of
white space replaced by ``_``. Spark has no NFKC function, so that one step runs as an
Arrow-batched pandas UDF; trimming, case and white space stay JVM-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC form of each value; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


# One run of white space, Unicode-aware (Java regex flag (?U)).
_WS = r"(?U)\s+"


def light_type(c: str | Column) -> Column:
    """Canonical warning-light code."""
    col = F.col(c) if isinstance(c, str) else c
    folded = nfkc(col)
    trimmed = F.regexp_replace(folded, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), _WS, "_")


def canonical_vehicle_id(c: str | Column) -> Column:
    """Vehicle id with surrounding white space removed and letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def utf8_length(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    col = F.col(c) if isinstance(c, str) else c
    return F.octet_length(col)
