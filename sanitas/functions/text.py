"""Text, flag and period expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Raw flags hold Portuguese yes/no text; only this exact spelling means yes.
TRUTHY_FLAG = "Sim"

# Placeholder the accreditation feed writes for a missing name, and the label
# that replaces every name sorting before it.
NOT_FOUND = "NÃO ACHOU"
UNKNOWN_LABEL = "DESCONHECIDO"

# A reporting month is four digits, a slash and a month 01 to 12.
PERIOD_PATTERN = r"^[0-9]{4}/(0[1-9]|1[0-2])\z"


def flag_true(col: Column | str, truthy: str = TRUTHY_FLAG) -> Column:
    """True only when the stored text equals ``truthy``; NULL gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(truthy))


def non_blank(col: Column | str) -> Column:
    """Neither NULL nor the empty string; blanks-only text counts as a value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def valid_period(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(PERIOD_PATTERN), F.lit(False))


def period_year(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 4).cast("int")


def period_month(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 6, 2).cast("int")


def previous_period(col: Column | str) -> Column:
    """'YYYY/MM' of the calendar month before a well-formed period."""
    y, m = period_year(col), period_month(col)
    py = F.when(m == 1, y - 1).otherwise(y)
    pm = F.when(m == 1, F.lit(12)).otherwise(m - 1)
    return F.format_string("%04d/%02d", py, pm)


def period_end_utc(col: Column | str) -> Column:
    """First instant, in UTC, of the month after a well-formed period."""
    y, m = period_year(col), period_month(col)
    ny = F.when(m == 12, y + 1).otherwise(y)
    nm = F.when(m == 12, F.lit(1)).otherwise(m + 1)
    return F.make_timestamp(ny, nm, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def sorts_before_sentinel(col: Column | str, sentinel: str = NOT_FOUND) -> Column:
    """Whether text sorts strictly before ``sentinel`` under the Unicode root
    collation at secondary strength (case ignored, accents count)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UNICODE_CI") < F.collate(F.lit(sentinel), "UNICODE_CI")


def _fold_rule():
    """The folding rule as a standalone function.  Defined inside a factory so
    that Spark ships it to Python workers by value, with no package import on
    the executors."""
    import unicodedata

    def fold(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text)
        stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
        return " ".join(stripped.upper().split())

    return fold


fold_text = _fold_rule()
fold_text.__doc__ = """Canonical decomposition, combining marks removed, upper case, blanks
trimmed and runs of blanks collapsed to one space."""


def _folded_udf():
    fold = _fold_rule()

    def fold_batch(texts: pd.Series) -> pd.Series:
        return texts.map(fold, na_action="ignore")

    return pandas_udf(fold_batch, StringType())


folded = _folded_udf()
