"""Text normalisation for catalog names, periodicity codes and column headers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Periodicity spellings accepted for each code, after trimming and lower-casing.
DAILY_SPELLINGS = ("d", "diária", "diaria")
MONTHLY_SPELLINGS = ("m", "mensal")


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def clean_name(text: Column | str) -> Column:
    """Unicode NFC, outer white space removed, inner runs of white space made one space."""
    text = F.col(text) if isinstance(text, str) else text
    composed = _nfc(text)
    trimmed = F.regexp_replace(composed, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")


def normalize_periodicity(text: Column | str) -> Column:
    """'D' for daily spellings, 'M' for monthly ones, null for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    folded = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return (
        F.when(folded.isin(*DAILY_SPELLINGS), F.lit("D"))
        .when(folded.isin(*MONTHLY_SPELLINGS), F.lit("M"))
    )


def standard_name(header: str) -> str:
    """A display header as unaccented lower snake_case, e.g. ' Código da Série ' -> 'codigo_da_serie'."""
    decomposed = unicodedata.normalize("NFD", header)
    unaccented = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    snake = re.sub(r"[^a-z0-9]+", "_", unaccented.lower())
    return snake.strip("_")
