"""Prepare any panel for learning and scoring: fit once, apply to any reports.

``PanelPreprocessor(spec).fit(panel)`` builds the complete windows of a long
panel once, fits the per-node scaling, the category dictionaries and (if asked)
the quantile bins on them, and returns a ``FittedPanel``: small tables of fitted
state that can be saved, loaded and applied to new panels.  Applying them is a
projection of literal expressions, so preparing any number of reports costs one
pass and no shuffle beyond the window build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..session import stage
from ..sources.store import TableStore
from ..spec import PanelSpec, cast_roles
from . import binning, encoding, scaling
from . import windows as win


@dataclass
class FittedPanel:
    spec: PanelSpec
    method: str | None
    normalizers: dict[str, scaling.Stats]
    dictionary: DataFrame
    bins: dict[str, binning.Bins] | None = None

    def _apply(self, windows: DataFrame) -> DataFrame:
        if self.bins is not None:
            # Bins are cut on unscaled values, so signs survive.
            return binning.apply(windows, self.bins)
        if self.method:
            return scaling.apply(windows, self.normalizers, self.method)
        return windows

    def training(self, panel: DataFrame) -> DataFrame:
        """Complete windows of ``panel``, scaled or binned with the fitted state."""
        return self._apply(win.complete_windows(cast_roles(panel, self.spec), self.spec))

    def scoring(self, panel: DataFrame) -> DataFrame:
        """Every report of ``panel``, gaps kept, scaled or binned with the fitted state."""
        return self._apply(win.report_windows(cast_roles(panel, self.spec), self.spec))

    def encoded(self, windows: DataFrame) -> DataFrame:
        """Categories replaced by their dictionary codes; unseen levels become null."""
        return encoding.encode(windows, self.dictionary, list(self.spec.static_discrete))

    def save(self, store: TableStore) -> None:
        spark = store.spark
        store.write("normalizers", scaling.to_frame(spark, self.normalizers))
        store.write("dictionary", self.dictionary)
        if self.bins is not None:
            store.write("breaks", binning.to_frame(spark, self.bins))

    @classmethod
    def load(cls, store: TableStore, spec: PanelSpec, method: str | None) -> "FittedPanel":
        normalizers = scaling.as_dict(store.read("normalizers"))
        bins = binning.as_dict(store.read("breaks")) if store.has("breaks") else None
        return cls(spec, method, normalizers, store.read("dictionary"), bins)


class PanelPreprocessor:
    def __init__(self, spec: PanelSpec, method: str | None = scaling.MIN_MAX, binned: bool = False, bin_probs=binning.BIN_PROBS):
        if method is not None and method not in scaling.METHODS:
            raise ValueError(f"unknown scaling method {method!r}; use one of {scaling.METHODS}")
        self.spec, self.method, self.binned, self.bin_probs = spec, method, binned, bin_probs

    def fit(self, panel: DataFrame) -> FittedPanel:
        """Fit scaling, dictionaries and bins on the complete windows of ``panel``."""
        complete = stage(win.complete_windows(cast_roles(panel, self.spec), self.spec), "complete_windows")
        normalizers = scaling.as_dict(scaling.fit(complete, self.spec.numeric_nodes))
        dictionary = complete.sparkSession.createDataFrame([], encoding.DICTIONARY_SCHEMA)
        for column in self.spec.static_discrete:
            dictionary = dictionary.unionByName(encoding.fit_levels(complete, column))
        bins = binning.as_dict(binning.fit(complete, self.spec.numeric_nodes, self.bin_probs)) if self.binned else None
        return FittedPanel(self.spec, self.method, normalizers, stage(dictionary, "dictionary"), bins)
