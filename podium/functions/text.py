"""Silver text cleaning: keep a small ASCII character set in text columns."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters kept by the cleaning rule: ASCII letters and digits, comma,
# period, backslash, double quote and single quote. Everything else, spaces
# included, is deleted.
DROP_PATTERN = r"""[^a-zA-Z0-9,.\\"']"""


def clean_text(c: str | Column) -> Column:
    """Native cleaning expression: delete every character outside the kept set.

    NULL stays NULL; a value whose characters are all deleted becomes ''.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, DROP_PATTERN, "")


def clean_text_udf(c: str | Column) -> Column:
    """Vectorised Python form of :func:`clean_text` (Arrow batches).

    Gives the same values as the native expression; kept as an option for
    clusters where long documents dominate and Python's regex is faster.
    """
    @F.pandas_udf(StringType())
    def _clean(values: pd.Series) -> pd.Series:
        return values.str.replace(DROP_PATTERN, "", regex=True)

    col = F.col(c) if isinstance(c, str) else c
    return _clean(col)


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_text_columns(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    use_udf: bool = False,
) -> DataFrame:
    """Clean, then trim spaces of, every string column (or the given ones).

    Which columns are cleaned follows the schema, so a column that schema
    inference typed as a number is left alone. All columns are rewritten in
    one projection.
    """
    names = list(columns) if columns is not None else string_columns(df)
    cleaner = clean_text_udf if use_udf else clean_text
    return df.withColumns({name: F.trim(cleaner(F.col(name))) for name in names})
