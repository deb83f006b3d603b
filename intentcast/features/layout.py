"""Column roles and ordering for training and scoring tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from intentcast.functions.sql import Columns, array, to_select_exprs

LABEL = "label"


@dataclass(frozen=True)
class FeatureLayout:
    """A table's key columns and its features, grouped into blocks of related columns.

    A scoring table has the keys followed by the features; a training table adds the label.
    """

    keys: Sequence[str]
    blocks: Mapping[str, Sequence[str]]
    array_blocks: Sequence[str] = ()

    @property
    def features(self) -> list[str]:
        """All feature column names, in model input order."""
        return [name for block in self.blocks.values() for name in block]

    @property
    def folded(self) -> Columns:
        """Feature expressions with each block in `array_blocks` packed into one array column."""
        columns: Columns = {}
        for name, block in self.blocks.items():
            columns |= (
                {name: array(block)} if name in self.array_blocks else zip(block, block)
            )
        return columns

    def compact(self, df: DataFrame) -> DataFrame:
        """Select the keys, features and any label, packing `array_blocks` for readability."""
        label_columns = [LABEL] if LABEL in df.columns else []
        return df.selectExpr(*self.keys, *to_select_exprs(self.folded), *label_columns)
