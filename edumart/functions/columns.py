"""Scalar column expressions shared by the model.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ACTIVE_CONTRACT_STATUSES, STATUS_ORDER


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tax_id(c: str | Column) -> Column:
    """Keep only ASCII digits of a company tax id; NULL stays NULL.

    No padding, length check or checksum: formatted, padded and digits-only
    spellings of one id all normalize to the same digit string.
    """
    return F.regexp_replace(col(c), r"[^0-9]", "")


def tax_id_join_key(c: str | Column) -> Column:
    """The mart's tax-id join key: NULL read as '', then digits only. Never NULL."""
    return normalize_tax_id(F.coalesce(col(c), F.lit("")))


def nonblank_tax_id(c: str | Column) -> Column:
    """Normalized tax id, or NULL when it is NULL or has no digits."""
    n = normalize_tax_id(c)
    return F.when(n != "", n)


def active_contract_flag(c: str | Column) -> Column:
    """1 for a contract in force or renewing (exact, case- and space-sensitive), else 0."""
    return F.when(col(c).isin(*ACTIVE_CONTRACT_STATUSES), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def classify_status(has_active: str | Column) -> Column:
    """A customer with any active contract is ACTIVE, every other customer INACTIVE."""
    return F.when(col(has_active) == 1, "ACTIVE").otherwise("INACTIVE")


def status_or_never(c: str | Column) -> Column:
    """A missing customer status means the institution was never a customer."""
    return F.coalesce(col(c), F.lit("NEVER"))


def status_rank(c: str | Column) -> Column:
    """Rank of a customer status, higher is better: ACTIVE 3, INACTIVE 2, NEVER 1."""
    n = len(STATUS_ORDER)
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = (F.when(col(c) == s, F.lit(n - i)) if expr is None else expr.when(col(c) == s, F.lit(n - i)))
    return expr


def status_from_rank(c: str | Column) -> Column:
    n = len(STATUS_ORDER)
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = (F.when(col(c) == n - i, F.lit(s)) if expr is None else expr.when(col(c) == n - i, F.lit(s)))
    return expr


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def growth(value: str | Column, prev: str | Column) -> Column:
    """(value - prev) / prev; NULL when prev is NULL or 0 or value is NULL."""
    return F.try_divide((col(value) - col(prev)).cast("double"), col(prev).cast("double"))


def year_number(c: str | Column) -> Column:
    """Census year text as an integer for year arithmetic; NULL when not a number."""
    return col(c).try_cast("int")


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def sum_or_null(c: str | Column) -> Column:
    """Sum ignoring NULLs; NULL when every input is NULL (SQL semantics)."""
    return F.sum(col(c))


def key_text(c: str | Column) -> Column:
    """A key part as text, with 'NULL' for a NULL part."""
    return F.coalesce(col(c).cast("string"), F.lit("NULL"))
