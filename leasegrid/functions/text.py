"""Text helpers expressed as built-in column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# White space as Python's str.strip() sees it, including the no-break space.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Spark's trim cuts only spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    """True when null or the empty string."""
    return c.isNull() | (c == "")


@F.pandas_udf(ArrayType(StringType()))
def nfkd_all(texts: pd.Series) -> pd.Series:
    """Unicode NFKD normalisation of every string of an array column (Arrow-batched)."""
    import unicodedata

    def norm(xs):
        if xs is None:
            return None
        return [None if x is None else unicodedata.normalize("NFKD", x) for x in xs]

    return texts.map(norm)
