"""Text normalisation for ids and free-text labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalised_reason(c: Column | str) -> Column:
    """Dispute reason: surrounding white space trimmed, lower case, inner blanks as underscores."""
    col = F.col(c) if isinstance(c, str) else c
    # (?U) makes \s match Unicode white space, not only ASCII.
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"(?U)\s", "_")


@pandas_udf(T.StringType())
def canonical_customer_id(ids: pd.Series) -> pd.Series:
    """Trim surrounding white space, apply Unicode NFC, then lower-case.

    Spark has no Unicode normalisation function, so this runs as an Arrow
    batch UDF; callers apply it to distinct ids only.
    """
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())
