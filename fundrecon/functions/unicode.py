"""Unicode name normalisation, the one step Spark SQL has no built-in for.

Arrow-batched pandas UDFs: each task normalises a column batch in Python
with the standard library; the grouping and matching stay in Spark.  The
UDF bodies are built inside factories so they ship to the Python workers by
value and need nothing but the standard library there.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def owner_name_key(name: str | None) -> str | None:
    """NFKC, case-folded, runs of white space collapsed to one space, trimmed."""
    if name is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()


def fund_name_key(name: str | None) -> str | None:
    """NFKC, lower-cased, runs of non-letters and non-digits collapsed to one space, trimmed."""
    if name is None:
        return None
    return re.sub(r"[\W_]+", " ", unicodedata.normalize("NFKC", name).lower()).strip()


def _owner_udf():
    def norm(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")
        return names.map(lambda s: spaces.sub(" ", _ud.normalize("NFKC", s).casefold()).strip(), na_action="ignore")

    return F.pandas_udf(norm, T.StringType())


def _fund_udf():
    def norm(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        other = _re.compile(r"[\W_]+")
        return names.map(lambda s: other.sub(" ", _ud.normalize("NFKC", s).lower()).strip(), na_action="ignore")

    return F.pandas_udf(norm, T.StringType())


def owner_name_norm(c) -> Column:
    """Column form of :func:`owner_name_key`."""
    return _owner_udf()(c)


def fund_name_norm(c) -> Column:
    """Column form of :func:`fund_name_key`."""
    return _fund_udf()(c)
