"""Column expressions used across the cleaning jobs and reports."""

from ledgerline.functions.columns import (
    AGE_BAND_LABELS,
    INCOME_BAND_LABELS,
    MONEY,
    age_band,
    as_double,
    digits_key,
    income_band,
    money,
    parse_date,
    pct,
    round_to,
    strip_text,
    title_case,
)

__all__ = [
    "AGE_BAND_LABELS",
    "INCOME_BAND_LABELS",
    "MONEY",
    "age_band",
    "as_double",
    "digits_key",
    "income_band",
    "money",
    "parse_date",
    "pct",
    "round_to",
    "strip_text",
    "title_case",
]
