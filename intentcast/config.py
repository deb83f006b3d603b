"""Domain constants and default job settings."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from hashlib import sha256

# Codes used in the event log's action_type column.
ACTION_TYPES = {
    "browse": 1,
    "cart": 2,
    "uncart": 3,
    "order": 4,
    "follow": 5,
    "click": 6,
}

# A pair is a combination of one user and one product (SKU).
PAIR_KEYS = ("user_id", "sku_id")

# Lengths, in days, of the trailing windows that end at a cutoff.
TRAILING_DAYS = (1, 2, 3, 4, 5, 6, 7)

TARGET_CATEGORY = 8
WINDOW_DAYS = 7
LABEL_DAYS = 5
HISTORY_START = date(2016, 2, 1)

# A cutoff is the prediction time (midnight): features look back from it and labels look forward.
PAIR_CUTOFF = date(2016, 4, 11)
USER_CUTOFF = date(2016, 4, 9)
SCORING_CUTOFF = date(2016, 4, 16)

ENSEMBLE_SIZE = 7
MIN_VOTES = 4
SHORTLIST_SIZE = 1500
BLEND_SHORTLIST_SIZE = 1000

# Training cutoffs and scoring cutoff of the models that produced the saved score files.
SAVED_CUTOFFS = tuple(
    date(2016, 3, 29) + timedelta(days) for days in range(ENSEMBLE_SIZE)
)
SAVED_SCORING_CUTOFF = date(2016, 4, 9)


@dataclass(frozen=True)
class UserSettings:
    """Settings for the user feature tables.

    With `saved_codes`, one-hot encoding uses the codes that `one_hot_vocabularies` saved in the
    work folder instead of the default vocabulary.
    """

    window_days: int = WINDOW_DAYS
    label_days: int = LABEL_DAYS
    history_start: date = HISTORY_START
    drop_repeats: bool = False
    saved_codes: bool = False

    def __post_init__(self) -> None:
        if self.window_days < max(TRAILING_DAYS):
            raise ValueError(f"window_days must be at least {max(TRAILING_DAYS)}")
        if self.label_days < 1:
            raise ValueError("label_days must be at least 1")


@dataclass(frozen=True)
class PairSettings(UserSettings):
    """Settings for the pair feature tables.

    `latest_comments` uses each product's latest reviews even if they postdate the cutoff. This
    leaks future data into training, so it is disabled by default. `all_review_fields` includes
    every additional numeric column of the review snapshots as a feature.
    """

    category: int = TARGET_CATEGORY
    latest_comments: bool = False
    all_review_fields: bool = False


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting settings.

    Each round adds one tree. Training stops early after `patience` rounds without a lower holdout
    loss. A leaf's weight is the sum of its rows' Hessians, p(1 - p). Training rows are partitioned
    across the cluster's cores, or across fewer tasks if each would get fewer than `rows_per_task`
    rows. Partitioning does not affect the trees.
    """

    max_depth: int
    learning_rate: float = 0.1
    row_share: float = 0.7
    feature_share: float = 0.6
    min_leaf_weight: float = 9.0
    max_trees: int = 300
    patience: int = 50
    holdout_share: float = 0.2
    seed: int = 0
    rows_per_task: int = 25_000

    def __post_init__(self) -> None:
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must lie in (0, 1]")
        if min(self.max_trees, self.patience, self.rows_per_task) < 1:
            raise ValueError("max_trees, patience and rows_per_task must be at least 1")


PAIR_FEATURES = PairSettings()
USER_FEATURES = UserSettings()
PAIR_BOOSTING = BoostingSettings(max_depth=4)
USER_BOOSTING = BoostingSettings(max_depth=3)


def build_variant_name(name: str, settings: object, default: object) -> str:
    """Append non-default settings to `name`, so that each variant gets its own folder."""
    defaults = asdict(default)
    overrides = {
        key: value for key, value in asdict(settings).items() if value != defaults[key]
    }
    return name + "".join(f"-{key}-{value}" for key, value in overrides.items())


def fingerprint(value: object) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]
