"""SQL expressions for bucketing and one-hot encoding categorical fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from intentcast.functions.sql import Columns, literal

# Maps the age labels in the user export to band codes.
AGE_BANDS = {
    "-1": 0,
    "15岁以下": 1,
    "16-25岁": 2,
    "26-35岁": 3,
    "36-45岁": 4,
    "46-55岁": 5,
    "56岁以上": 6,
}
UNKNOWN = -1

# Lower bound of each tenure band, in days since registration.
TENURE_STARTS = (0, 10, 30, 60, 120, 360)

# Codes to one-hot encode. They are fixed so that training and scoring always share a schema.
Vocabulary = Mapping[str, Sequence[int]]
USER_CODES: Vocabulary = {
    "age": (UNKNOWN, *AGE_BANDS.values()),
    "sex": (0, 1, 2),
    "user_lv_cd": (1, 2, 3, 4, 5),
}
TENURE_CODES: Vocabulary = {"reg_time": range(len(TENURE_STARTS))}
PRODUCT_CODES: Vocabulary = {"a1": (-1, 1, 2, 3), "a2": (-1, 1, 2), "a3": (-1, 1, 2)}
COMMENT_CODES: Vocabulary = {"comment_num": (0, 1, 2, 3, 4)}


def age_band(column: str = "age") -> str:
    """Map an age label to its band code by exact match; other values and null map to `UNKNOWN`."""
    cases = " ".join(
        f"WHEN {literal(label)} THEN {code}" for label, code in AGE_BANDS.items()
    )
    return f"CASE {column} {cases} ELSE {UNKNOWN} END"


def tenure_band(cutoff: date, registration_column: str = "user_reg_tm") -> str:
    """Bucket account age at the cutoff; accounts that did not exist yet map to `UNKNOWN`."""
    tenure = f"datediff({literal(cutoff)}, {registration_column})"
    bands_desc = reversed(list(enumerate(TENURE_STARTS)))
    cases = " ".join(
        f"WHEN {tenure} >= {start} THEN {code}" for code, start in bands_desc
    )
    return f"CASE {cases} ELSE {UNKNOWN} END"


def one_hot(vocabulary: Vocabulary) -> Columns:
    """Return one-hot columns named like `a1_m1`. Null and unlisted codes encode as all zeros."""
    return {
        f"{field}_{code}".replace("-", "m"): f"IF({field} = {code}, 1, 0)"
        for field, codes in vocabulary.items()
        for code in codes
    }
