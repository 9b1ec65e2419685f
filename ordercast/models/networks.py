"""Convolutional and recurrent forecasters fitted per series (or per panel) in parallel.

The work is split the way Spark runs it best:

1. Spark builds the features: per-series scaling, lag windows and seed windows
   (``ordercast.operators.windows``) are ordinary window aggregates.
2. ``fit_networks`` groups the training windows by series key and fits one small network
   per group with ``applyInPandas``; the result is a table of weights, one row per series.
3. ``recursive_forecast`` joins the weights to the seed windows and rolls each model
   forward with ``mapInPandas``; ``fitted_values`` does the same for in-sample windows.
4. Spark joins the predictions back to the held-out weeks, undoes the scaling and scores.

A group is one series (bounded by the weeks of the span), so a task never holds more than
one series' windows.  The groups are spread over a fixed count of tasks before fitting, which
adaptive execution does not merge, so small but slow fits are not folded into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ordercast.models import kernels
from ordercast.session import grouped_for_fits


def ship_package() -> None:
    """Send this package's code to Python workers with each task, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules["ordercast"])


@dataclass(frozen=True)
class NetSpec:
    """Architecture and training settings of one network family."""

    name: str
    kind: str            # "cnn" or "lstm"
    length: int          # lookback window
    size: int            # filters (cnn) or units (lstm)
    epochs: int
    batch_size: int
    channels: int = 1
    outputs: int = 1

    def net(self):
        if self.kind == "cnn":
            return kernels.Conv1DNet(self.length, self.channels, self.size, 3, self.outputs)
        return kernels.ReluLSTMNet(self.length, self.channels, self.size, self.outputs)

    def with_width(self, k: int) -> "NetSpec":
        return NetSpec(self.name, self.kind, self.length, self.size, self.epochs, self.batch_size, k, k)

    def resolve(self, width: int) -> "NetSpec":
        """A panel spec (``channels == 0``) takes its width from the data: K series in, K out."""
        return self if self.channels else self.with_width(width)


# The comparison app's per-series networks and the notebooks' panel networks.
CNN = NetSpec("CNN", "cnn", 12, 32, 50, 8)
LSTM = NetSpec("LSTM", "lstm", 18, 32, 50, 12)
PANEL_CNN = NetSpec("CNN", "cnn", 12, 64, 100, 8, channels=0, outputs=0)
PANEL_LSTM = NetSpec("LSTM", "lstm", 18, 64, 100, 12, channels=0, outputs=0)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def _key_text(pdf: pd.DataFrame, keys: Sequence[str]) -> str:
    return "␟".join(str(pdf[k].iloc[0]) for k in keys)


def weights_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(_key_fields(df, keys) + [
        StructField("model", StringType()),
        StructField("weights", ArrayType(DoubleType())),
        StructField("loss", DoubleType()),
        StructField("windows", LongType()),
        StructField("width", IntegerType()),
        StructField("status", StringType()),
    ])


def _as_tensor(values: pd.Series, channels: int) -> np.ndarray:
    """Stack a column of arrays (L values or L vectors) into (n, L, C)."""
    rows = [np.asarray([np.asarray(v, dtype=float) for v in item], dtype=float) for item in values]
    arr = np.asarray(rows, dtype=float)
    return arr.reshape(len(rows), -1, channels)


def fit_networks(windows: DataFrame, keys: Sequence[str], spec: NetSpec, seed_base: int = kernels.BASE_SEED,
                 partitions: int | None = None) -> DataFrame:
    """Fit one network per group of lag windows (``inputs``, ``target``); a weights table.

    Groups without windows do not appear; callers report them with a status row.
    """
    keys = list(keys)
    ship_package()
    schema = weights_schema(windows, keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        y = np.asarray([np.atleast_1d(np.asarray(t, dtype=float)) for t in pdf["target"]], dtype=float)
        use = spec.resolve(y.shape[1])
        x = _as_tensor(pdf["inputs"], use.channels)
        net = use.net()
        params, loss, finite = kernels.train(net, x, y, spec.epochs, spec.batch_size,
                                             kernels.series_seed(_key_text(pdf, keys), seed_base))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update(model=[spec.name], weights=[kernels.pack(params).tolist() if finite else None],
                   loss=[loss], windows=[len(x)], width=[use.channels], status=["ok" if finite else "diverged"])
        return pd.DataFrame(out)

    return grouped_for_fits(windows, keys, partitions).applyInPandas(fit, schema)


def recursive_forecast(weights: DataFrame, seeds: DataFrame, keys: Sequence[str], spec: NetSpec,
                       horizon: int = 6) -> DataFrame:
    """Roll each fitted model forward ``horizon`` steps from its seed window, feeding each
    prediction back as input; never reads held-out values.  One row per key and step with
    ``yhat_scaled`` (an array of ``outputs`` values)."""
    keys = list(keys)
    ship_package()
    joined = weights.where(F.col("status") == "ok").join(seeds, keys)
    schema = StructType(_key_fields(joined, keys) + [
        StructField("model", StringType()), StructField("step", IntegerType()),
        StructField("yhat_scaled", ArrayType(DoubleType())),
    ])

    def roll(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                use = spec.resolve(int(rec["width"]))
                net = use.net()
                params = kernels.unpack(net, np.asarray(rec["weights"], dtype=float))
                seed = _as_tensor(pd.Series([rec["seed"]]), use.channels)[0]
                preds = kernels.roll_forward(net, params, seed, horizon)
                for step, p in enumerate(preds, start=1):
                    out.append({**{k: rec[k] for k in keys}, "model": rec["model"], "step": step,
                                "yhat_scaled": [float(v) for v in p]})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return joined.select(*keys, "model", "weights", "width", "seed").mapInPandas(roll, schema)


def fitted_values(weights: DataFrame, windows: DataFrame, keys: Sequence[str], spec: NetSpec) -> DataFrame:
    """One-step predictions of each fitted model on its own training windows.

    Windows are gathered per series first (at most the weeks of the span), so each series'
    weights travel once, not once per window, and all its windows go through one batched
    forward pass.
    """
    keys = list(keys)
    ship_package()
    per_series = windows.groupBy(*keys).agg(F.collect_list(F.struct("week", "inputs", "target")).alias("_wins"))
    joined = weights.where(F.col("status") == "ok").select(*keys, "model", "weights", "width").join(per_series, keys)
    schema = StructType(_key_fields(joined, keys) + [
        StructField("model", StringType()), StructField("week", windows.schema["week"].dataType),
        StructField("fitted", ArrayType(DoubleType())), StructField("target", ArrayType(DoubleType())),
    ])

    def predict(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                use = spec.resolve(int(rec["width"]))
                net = use.net()
                params = kernels.unpack(net, np.asarray(rec["weights"], dtype=float))
                wins = list(rec["_wins"])
                if not wins:
                    continue
                pred, _ = net.forward(params, _as_tensor(pd.Series([w["inputs"] for w in wins]), use.channels))
                for w, p in zip(wins, pred):
                    out.append({**{k: rec[k] for k in keys}, "model": rec["model"], "week": w["week"],
                                "fitted": [float(v) for v in np.atleast_1d(p)],
                                "target": [float(v) for v in np.atleast_1d(np.asarray(w["target"], dtype=float))]})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return joined.mapInPandas(predict, schema)
