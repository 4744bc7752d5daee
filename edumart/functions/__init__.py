"""Scalar column functions (tax-id normalization, status rules, safe ratios)."""

from .columns import (
    active_contract_flag,
    classify_status,
    growth,
    key_text,
    nonblank_tax_id,
    normalize_tax_id,
    ratio,
    status_from_rank,
    status_or_never,
    status_rank,
    tax_id_join_key,
    trimmed_upper,
    year_number,
)

__all__ = [
    "active_contract_flag",
    "classify_status",
    "growth",
    "key_text",
    "nonblank_tax_id",
    "normalize_tax_id",
    "ratio",
    "status_from_rank",
    "status_or_never",
    "status_rank",
    "tax_id_join_key",
    "trimmed_upper",
    "year_number",
]
