"""Text normalisation helpers.

Spark SQL has no Unicode normalisation function, so NFC runs in an
Arrow-batched pandas UDF: whole column batches cross to Python at once and
the per-value work is one call to ``unicodedata``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


@pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(_nfc, na_action="ignore")


@pandas_udf(StringType())
def _strip_nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s.strip()), na_action="ignore")


@pandas_udf(StringType())
def _casefold_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s.strip()).lower(), na_action="ignore")


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column."""
    return _nfc_udf(col)


def strip_nfc(col: Column) -> Column:
    """White space trimmed at both ends, then NFC."""
    return _strip_nfc_udf(col)


def casefold_key(col: Column) -> Column:
    """White space trimmed at both ends, NFC, then lower case: a collision key for emails."""
    return _casefold_key_udf(col)
