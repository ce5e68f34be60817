"""Person name keys for matching the same person across list rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def name_key(name: Column | str) -> Column:
    """The name in Unicode NFC, lower-cased, each white-space run (no-break
    space included) made one space, ends trimmed.

    Spark has no Unicode normalisation expression, so that one step runs as a
    vectorised pandas function over Arrow batches; the rest stays in the JVM.
    """
    c = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(_nfc(c))
    collapsed = F.regexp_replace(lowered, "[\\s\\u001c-\\u001f\\u00a0\\u2000-\\u200a\\u202f\\u205f\\u3000\\u1680\\u0085\\u2028\\u2029]+", " ")
    return F.regexp_replace(collapsed, "\\A \\z|\\A | \\z", "")


def letter_key(name: Column | str) -> Column:
    """The letters of the name in Unicode NFC, lower-cased; everything else goes."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.lower(_nfc(c)), "[^\\p{L}]+", "")
