"""Feature tables built from a data directory and stored by cutoff in a work directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import (
    PAIR_FEATURES,
    USER_FEATURES,
    PairSettings,
    UserSettings,
    fingerprint,
    build_variant_name,
)
from intentcast.features.events import deduplicate_events
from intentcast.features.layout import LABEL, FeatureLayout
from intentcast.features.pair_table import (
    PAIR_CODES,
    get_training_period,
    build_pair_layout,
    build_pair_table,
    resolve_review_fields,
    filter_history_by_key,
    aggregate_history,
)
from intentcast.features.user_table import build_user_layout, build_user_table
from intentcast.features.vocabularies import load_vocabulary
from intentcast.functions.encoding import USER_CODES, Vocabulary
from intentcast.functions.sql import literal
from intentcast.session import trigger_context_cleanup, resolve_work_folder
from intentcast.sources.log_tallies import refresh_log_tallies
from intentcast.sources.outputs import DatePartitionedTable, SnapshotTable
from intentcast.sources.shop import ShopTables, read_all_reviews, read_table

log = logging.getLogger(__name__)

# Number of cutoffs built per scan of the event log. An interrupted run loses at most one batch.
CUTOFFS_PER_PASS = 7

_HISTORY_SETTINGS = ("window_days", "label_days", "history_start", "drop_repeats")


class FeatureStore:
    """Builds, persists and reads training and scoring tables with one column per feature."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        pairs: PairSettings = PAIR_FEATURES,
        users: UserSettings = USER_FEATURES,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = resolve_work_folder(spark, work_dir)
        self.pairs = pairs
        self.users = users
        self._pair_codes, self.pair_suffix = self._encoding(
            pairs, PAIR_FEATURES, PAIR_CODES
        )
        self._user_codes, self.user_suffix = self._encoding(
            users, USER_FEATURES, USER_CODES
        )
        self._pair_training = self._pair_table("pair_training")
        self._pair_scoring = self._pair_table("pair_scoring")

    @cached_property
    def pair_layout(self) -> FeatureLayout:
        """The column layout of the pair tables."""
        return build_pair_layout(
            self._pair_codes, resolve_review_fields(self._shop(), self.pairs)
        )

    @cached_property
    def user_layout(self) -> FeatureLayout:
        """The column layout of the user tables."""
        return build_user_layout(self._user_codes)

    def history(self, cutoffs: Sequence[date]) -> DataFrame:
        """Aggregate the event log once, for reuse as `history` by any table of these cutoffs."""
        for name in _HISTORY_SETTINGS:
            if getattr(self.pairs, name) != getattr(self.users, name):
                raise ValueError(
                    f"pair and user tables need the same {name} to share a history"
                )
        actions = self._shop().actions
        if self.pairs.drop_repeats:
            actions = deduplicate_events(actions)
        return aggregate_history(
            actions, sorted(set(cutoffs)), self.pairs, labelled=True
        )

    def pair_training(
        self,
        cutoffs: Sequence[date],
        rebuild: bool = False,
        batch_size: int = CUTOFFS_PER_PASS,
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Return labelled pair features, reusing completed partitions unless `rebuild` is set."""
        table = self._pair_training
        pending = cutoffs if rebuild else table.missing(cutoffs)
        self._build_pairs(table, pending, batch_size, history=history)
        return table.read(cutoffs)

    def pair_training_as_of(
        self, cutoffs: Sequence[date], day: date, batch_size: int
    ) -> DataFrame:
        """Return pair training data, backfilling missing cutoffs from events logged before `day`."""
        table = self._pair_training
        self._build_pairs(
            table, table.missing(cutoffs), batch_size, f"log_date < {literal(day)}"
        )
        return table.read(cutoffs)

    def refreshed_pair_training(
        self, cutoffs: Sequence[date], batch_size: int
    ) -> DataFrame:
        """Incrementally refresh and return pair training data. A cutoff is not rebuilt if the
        events in its history and label window are unchanged since its last refresh."""
        log_stats = sorted(
            refresh_log_tallies(self.spark, self.data_dir, self.work_dir).items()
        )

        def hash_inputs(cutoff: date) -> str:
            period = get_training_period(cutoff, self.pairs)
            return fingerprint(
                [
                    rows
                    for (_, day), rows in log_stats
                    if period.start <= day < period.end
                ]
            )

        table = self._pair_training
        stored = table.sources(cutoffs)
        current = {cutoff: hash_inputs(cutoff) for cutoff in cutoffs}
        stale = [cutoff for cutoff in cutoffs if stored.get(cutoff) != current[cutoff]]
        self._build_pairs(table, stale, batch_size, sources=current)
        return table.read(cutoffs)

    def pair_scoring(
        self, cutoff: date, rebuild: bool = False, history: DataFrame | None = None
    ) -> DataFrame:
        """Return unlabelled pair features, reusing the cutoff's training partition if possible."""
        table = self._pair_scoring
        if rebuild or table.missing([cutoff]):
            if rebuild or self._pair_training.missing([cutoff]):
                self._build_pairs(table, [cutoff], history=history)
            else:
                table.write(
                    self._pair_training.read([cutoff]).drop(LABEL), dates=[cutoff]
                )
        return table.read([cutoff])

    def user_training(
        self, cutoff: date, history: DataFrame | None = None
    ) -> DataFrame:
        """Build and return the labelled user table, overwriting any previous version."""
        return self._build_users(
            "user_training", cutoff, labelled=True, history=history
        )

    def user_scoring(self, cutoff: date, history: DataFrame | None = None) -> DataFrame:
        """Build and return the unlabelled user table, overwriting any previous version."""
        return self._build_users(
            "user_scoring", cutoff, labelled=False, history=history
        )

    def _encoding(
        self,
        settings: UserSettings,
        default_settings: UserSettings,
        default_codes: Vocabulary,
    ) -> tuple[Vocabulary, str]:
        """Return the one-hot vocabulary and the path suffix that identifies this table variant."""
        suffix = build_variant_name("", settings, default_settings)
        if not settings.saved_codes:
            return default_codes, suffix
        codes = load_vocabulary(self.spark, self.work_dir, default_codes)
        return codes, f"{suffix}-{fingerprint(codes)}"

    def _pair_table(self, name: str) -> DatePartitionedTable:
        path = f"{self.work_dir}/{name}{self.pair_suffix}"
        return DatePartitionedTable(self.spark, path, split_by="cutoff")

    def _shop(self) -> ShopTables:
        shop = ShopTables.read(self.spark, self.data_dir)
        if self.pairs.all_review_fields:
            return replace(shop, comments=read_all_reviews(self.spark, self.data_dir))
        return shop

    def _build_pairs(
        self,
        table: DatePartitionedTable,
        cutoffs: Sequence[date],
        batch_size: int = CUTOFFS_PER_PASS,
        event_filter: str = "true",
        sources: Mapping[date, str] | None = None,
        history: DataFrame | None = None,
    ) -> None:
        pending = sorted(set(cutoffs))
        for start in range(0, len(pending), batch_size):
            dates = pending[start : start + batch_size]
            log.info("Building %s for %s", table.path, ", ".join(map(str, dates)))
            shop = self._shop()
            shop = replace(shop, actions=shop.actions.filter(event_filter))
            labelled = table is self._pair_training
            df = build_pair_table(
                shop, dates, self.pairs, labelled, self._pair_codes, history
            )
            table.write_from(df, {day: sources and sources[day] for day in dates})
            if len(pending) > 1:
                del df
                trigger_context_cleanup(self.spark)

    def _build_users(
        self, name: str, cutoff: date, labelled: bool, history: DataFrame | None
    ) -> DataFrame:
        path = f"{self.work_dir}/{name}{self.user_suffix}/{cutoff}"
        log.info("Building %s", path)
        actions, users = (
            read_table(self.spark, self.data_dir, t) for t in ("actions", "users")
        )
        counts = (
            None
            if history is None
            else filter_history_by_key(history, "user_id", [cutoff])
        )
        df = build_user_table(
            actions, users, cutoff, self.users, labelled, self._user_codes, counts
        )
        return SnapshotTable(self.spark, path).replace(df)
