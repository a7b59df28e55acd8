"""Model definitions (layer lists) and parameters (weights layout).

The weights layout is one row per parameter: ``(model_id, version, layer, kind,
idx, v)`` where ``kind`` is ``weight`` or ``bias`` and ``idx`` holds the
position: ``[out, in]`` for a dense layer, ``[out, in_ch, ky, kx]`` for a
convolution and ``[out]`` for a bias.
"""

from __future__ import annotations

import copy
import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessella.sources.generators import uniform_hash

PARAM_OPS = ("linear", "conv2d")


def parse_idx(col):
    """Parse index text such as ``[3,17]`` as ``array<int>``."""
    return F.from_json(col, "array<int>")


def expected_parameters(layers: DataFrame) -> DataFrame:
    """Every parameter position a layer list calls for, as
    ``(model_id, version, layer, kind, idx array<int>)``."""
    p = layers.where(F.col("op").isin(*PARAM_OPS)).select(
        "model_id", "version", F.col("seq").alias("layer"), "op", "in_size", "out_size", "kernel"
    )
    o = F.explode(F.sequence(F.lit(0), F.col("out_size") - 1))
    with_o = p.where(F.col("out_size") > 0).withColumn("o", o)
    bias = with_o.select("model_id", "version", "layer", F.lit("bias").alias("kind"), F.array("o").alias("idx"))
    lin = (
        with_o.where((F.col("op") == "linear") & (F.col("in_size") > 0))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("in_size") - 1)))
        .select("model_id", "version", "layer", F.lit("weight").alias("kind"), F.array("o", "j").alias("idx"))
    )
    conv = (
        with_o.where((F.col("op") == "conv2d") & (F.col("in_size") > 0) & (F.col("kernel") > 0))
        .withColumn("c", F.explode(F.sequence(F.lit(0), F.col("in_size") - 1)))
        .withColumn("ky", F.explode(F.sequence(F.lit(0), F.col("kernel") - 1)))
        .withColumn("kx", F.explode(F.sequence(F.lit(0), F.col("kernel") - 1)))
        .select("model_id", "version", "layer", F.lit("weight").alias("kind"),
                F.array("o", "c", "ky", "kx").alias("idx"))
    )
    return lin.unionByName(conv).unionByName(bias)


def validate_model_weights(layers: DataFrame, weights: DataFrame) -> DataFrame:
    """Per model version: expected, present, missing, extra, repeated and valid."""
    keys = ["model_id", "version", "layer", "kind", "idx"]
    exp = expected_parameters(layers).withColumn("_exp", F.lit(True))
    got = (
        weights.select("model_id", "version", "layer", "kind", parse_idx(F.col("idx")).alias("idx"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    both = exp.join(got, keys, "full_outer")
    is_exp = F.col("_exp").isNotNull()
    cnt = F.coalesce(F.col("_cnt"), F.lit(0))
    stats = both.groupBy("model_id", "version").agg(
        F.count(F.when(is_exp, 1)).alias("expected"),
        F.count(F.when(is_exp & (cnt >= 1), 1)).alias("present"),
        F.coalesce(F.sum(F.when(~is_exp, cnt)), F.lit(0)).cast("bigint").alias("extra"),
        F.count(F.when(is_exp & (cnt > 1), 1)).alias("repeated"),
    )
    versions = layers.select("model_id", "version").distinct()
    out = versions.join(stats, ["model_id", "version"], "left").fillna(
        0, subset=["expected", "present", "extra", "repeated"]
    )
    missing = F.col("expected") - F.col("present")
    return out.select(
        "model_id", "version",
        F.col("expected").cast("bigint").alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        missing.cast("bigint").alias("missing"),
        F.col("extra").cast("bigint").alias("extra"),
        F.col("repeated").cast("bigint").alias("repeated"),
        ((missing == 0) & (F.col("extra") == 0) & (F.col("repeated") == 0)).alias("valid"),
    )


def _expected_shapes(layer_rows) -> dict:
    """``(version, layer, kind) -> index bounds`` for the parameter layers of one model."""
    out = {}
    for r in layer_rows:
        if r["op"] not in PARAM_OPS or r["out_size"] is None or r["in_size"] is None:
            continue
        if r["op"] == "linear":
            dims = (r["out_size"], r["in_size"])
        elif r["kernel"] is None:
            continue
        else:
            dims = (r["out_size"], r["in_size"], r["kernel"], r["kernel"])
        out[(r["version"], r["seq"], "weight")] = dims
        out[(r["version"], r["seq"], "bias")] = (r["out_size"],)
    return out


def valid_versions(layers: DataFrame, weights: DataFrame, model_id: int) -> list[int]:
    """Versions of ``model_id`` whose weights hold every expected entry once and nothing else.

    One aggregation per (version, layer, kind): row count, distinct positions
    and the range of every index dimension. Entries are all in range, distinct
    and as many as expected exactly when the full report has no missing,
    extra or repeated entry.
    """
    lrows = layers.where(F.col("model_id") == model_id).select(
        "version", "seq", "op", "in_size", "out_size", "kernel").distinct().collect()
    versions = {r["version"] for r in lrows}
    expected = _expected_shapes(lrows)
    idx = parse_idx(F.col("idx"))
    w = weights.where(F.col("model_id") == model_id).select("version", "layer", "kind", idx.alias("idx"))
    aggs = [F.count(F.lit(1)).alias("n"), F.countDistinct("idx").alias("nd"),
            F.min(F.size("idx")).alias("smin"), F.max(F.size("idx")).alias("smax")]
    for d in range(4):
        aggs += [F.min(F.get("idx", d)).alias(f"lo{d}"), F.max(F.get("idx", d)).alias(f"hi{d}")]
    stats = {(r["version"], r["layer"], r["kind"]): r for r in
             w.groupBy("version", "layer", "kind").agg(*aggs).collect()}
    bad = set()
    for key, r in stats.items():
        dims = expected.get(key)
        ok = dims is not None and r["smin"] == r["smax"] == len(dims) and r["n"] == r["nd"]
        if ok:
            for d, size in enumerate(dims):
                if r[f"lo{d}"] is None or r[f"lo{d}"] < 0 or r[f"hi{d}"] >= size:
                    ok = False
        count = 1
        for size in dims or ():
            count *= size
        if not ok or r["n"] != count:
            bad.add(key[0])
    for key in expected:
        if key not in stats:
            bad.add(key[0])
    return sorted(v for v in versions if v not in bad)


def highest_valid_version(layers: DataFrame, weights: DataFrame, model_id: int) -> int | None:
    """The greatest version of ``model_id`` whose weights are complete and unique."""
    valid = valid_versions(layers, weights, model_id)
    return valid[-1] if valid else None


SUMMARY_SCHEMA = StructType([
    StructField("model_id", LongType()), StructField("version", IntegerType()),
    StructField("seq", IntegerType()), StructField("op", StringType()),
    StructField("out_shape", ArrayType(IntegerType())), StructField("params", LongType()),
    StructField("macs", LongType()), StructField("total_params", LongType()),
    StructField("total_macs", LongType()),
])


def _int(x, default: int) -> int:
    """An integer layer setting; null (None, or NaN from a pandas column) gives ``default``."""
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return default
    return int(x)


def layer_shapes(layer_rows: list[dict], input_shape: list[int]) -> list[tuple[list[int], int, int]]:
    """Output shape, parameter count and multiply-adds of each layer in order."""
    shape = list(input_shape)
    out = []
    for r in layer_rows:
        op = r["op"]
        params = macs = 0
        if op == "linear":
            i, o = int(r["in_size"]), int(r["out_size"])
            shape, params, macs = [o], o * i + o, o * i
        elif op == "conv2d":
            c_in, c_out, k = int(r["in_size"]), int(r["out_size"]), int(r["kernel"])
            p = _int(r["padding"], 0)
            s = _int(r["stride"], 1)
            h = (shape[1] + 2 * p - k) // s + 1
            w = (shape[2] + 2 * p - k) // s + 1
            shape = [c_out, h, w]
            params, macs = c_out * c_in * k * k + c_out, c_out * h * w * c_in * k * k
        elif op == "max_pool2d":
            k = int(r["kernel"])
            s = _int(r["stride"], k)
            shape = [shape[0], (shape[1] - k) // s + 1, (shape[2] - k) // s + 1]
        elif op == "flatten":
            shape = [int(np.prod(shape))]
        elif op == "sigmoid":
            pass
        else:
            raise ValueError(f"unknown layer op {op!r}")
        out.append((list(shape), params, macs))
    return out


def _summarize_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq")
    rows = pdf.to_dict("records")
    first = rows[0].get("input_shape")
    input_shape = json.loads(first) if isinstance(first, str) else []
    res = layer_shapes(rows, input_shape)
    out = pd.DataFrame({
        "model_id": pdf["model_id"].astype("int64").values,
        "version": pdf["version"].astype("int32").values,
        "seq": pdf["seq"].astype("int32").values,
        "op": pdf["op"].values,
        "out_shape": [s for s, _, _ in res],
        "params": [p for _, p, _ in res],
        "macs": [m for _, _, m in res],
    })
    out["total_params"] = out["params"].cumsum()
    out["total_macs"] = out["macs"].cumsum()
    return out


def model_summary(layers: DataFrame) -> DataFrame:
    """Per model version and layer: out_shape, params, macs and running totals.

    The fold over a model's layers is sequential, so each model version (a
    short, bounded layer list) is one group of ``applyInPandas``.
    """
    cols = ["model_id", "version", "seq", "op", "in_size", "out_size", "kernel", "padding", "stride", "input_shape"]
    return layers.select(*cols).dropDuplicates(["model_id", "version", "seq"]).groupBy(
        "model_id", "version"
    ).applyInPandas(_summarize_group, SUMMARY_SCHEMA)


@dataclass
class Layer:
    seq: int
    op: str
    in_size: int | None = None
    out_size: int | None = None
    kernel: int | None = None
    padding: int | None = None
    stride: int | None = None
    weight: np.ndarray | None = None
    bias: np.ndarray | None = None


@dataclass
class Model:
    model_id: int
    version: int
    input_shape: list[int]
    layers: list[Layer] = field(default_factory=list)

    @property
    def parameters(self) -> dict[tuple[int, str], np.ndarray]:
        """The layers' arrays by layer and kind (``weight`` or ``bias``)."""
        return {(l.seq, kind): a for l in self.layers for kind, a in (("weight", l.weight), ("bias", l.bias)) if a is not None}

    @property
    def n_params(self) -> int:
        return sum(a.size for a in self.parameters.values())


def set_parameters(model: Model, weights: DataFrame) -> None:
    """Copy the values of a weights-layout table ``(layer, kind, idx, v)`` into the
    model's arrays; positions outside their shapes are ignored."""
    t = weights.select("layer", "kind", "idx", "v").toArrow().combine_chunks()
    layer, kinds = t["layer"].to_numpy(), t["kind"].to_numpy()
    rank = pc.fill_null(pc.list_value_length(t["idx"]), 0).to_numpy()
    for (seq, kind), target in model.parameters.items():
        own = t.filter(pa.array((layer == seq) & (kinds == kind) & (rank == target.ndim)))
        idx = pc.fill_null(pc.list_flatten(own["idx"]), -1).to_numpy().reshape(-1, target.ndim)
        inside = ((idx >= 0) & (idx < target.shape)).all(axis=1)
        target[tuple(idx[inside].T)] = own["v"].to_numpy()[inside]


def load_model(layers: DataFrame, weights: DataFrame, model_id: int, version: int,
               only_seq: int | None = None) -> Model:
    """Bring one model version to the driver as NumPy arrays.

    A missing parameter is an error in every layer, or only in
    layer ``only_seq`` when a job uses that one layer.
    """
    lrows = [
        r.asDict()
        for r in layers.where((F.col("model_id") == model_id) & (F.col("version") == version))
        .dropDuplicates(["seq"]).orderBy("seq").collect()
    ]
    if not lrows:
        raise ValueError(f"model {model_id} version {version} has no layers")
    first = lrows[0].get("input_shape")
    model = Model(model_id, version, json.loads(first) if first else [])
    for r in lrows:
        layer = Layer(r["seq"], r["op"], r["in_size"], r["out_size"], r["kernel"], r["padding"], r["stride"])
        if layer.op in PARAM_OPS:
            window = () if layer.op == "linear" else (layer.kernel, layer.kernel)
            layer.weight = np.full((layer.out_size, layer.in_size, *window), np.nan)
            layer.bias = np.full((layer.out_size,), np.nan)
        model.layers.append(layer)
    mine = weights.where((F.col("model_id") == model_id) & (F.col("version") == version))
    set_parameters(model, mine.withColumn("idx", parse_idx(F.col("idx"))))
    for (seq, _), values in model.parameters.items():
        if only_seq in (None, seq) and np.isnan(values).any():
            raise ValueError(f"model {model_id} v{version} layer {seq} has missing parameters")
    return model


def weights_frame(spark, parameters: dict[tuple[int, str], np.ndarray]) -> DataFrame:
    """Arrays by layer and kind in the weights layout ``(layer, kind, idx, v)``."""
    schema = pa.schema([("layer", pa.int32()), ("kind", pa.string()), ("idx", pa.list_(pa.int32())), ("v", pa.float64())])
    parts = [schema.empty_table()]
    for (seq, kind), values in parameters.items():
        idx = np.indices(values.shape, np.int32).reshape(values.ndim, -1).T.ravel()
        ends = np.arange(values.size + 1, dtype=np.int32) * values.ndim
        parts.append(pa.Table.from_arrays(
            [pa.repeat(pa.scalar(seq, pa.int32()), values.size), pa.repeat(kind, values.size),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(idx)), pa.array(values.ravel(), pa.float64())],
            schema=schema))
    return spark.createDataFrame(pa.concat_tables(parts).combine_chunks())


def initial_weights(layers: DataFrame, model_id: int, version: int, seed: int = 0) -> DataFrame:
    """Fresh parameters for a layer list in the weights layout
    ``(layer, kind, idx, v)``: uniform in ±1/sqrt(fan_in) per layer, where
    fan_in is ``in_size`` (dense) or ``in_size·kernel²`` (convolution)."""
    mine = layers.where((F.col("model_id") == model_id) & (F.col("version") == version))
    exp = expected_parameters(mine)
    fan = mine.select(
        F.col("seq").alias("layer"),
        F.when(F.col("op") == "conv2d", F.col("in_size") * F.col("kernel") * F.col("kernel"))
        .otherwise(F.col("in_size")).alias("fan_in"),
    )
    u = uniform_hash(seed, [F.col("layer"), F.col("kind"), F.array_join(F.col("idx"), ",")])
    bound = F.lit(1.0) / F.sqrt(F.col("fan_in").cast("double"))
    return exp.join(fan, "layer").select("layer", "kind", "idx", (bound * (F.lit(2.0) * u - F.lit(1.0))).alias("v"))


def model_from_weights(template: Model, weights: DataFrame) -> Model:
    """A copy of ``template`` with parameters from a weights-layout table."""
    out = copy.deepcopy(template)
    for values in out.parameters.values():
        values.fill(np.nan)
    set_parameters(out, weights)
    if any(np.isnan(values).any() for values in out.parameters.values()):
        raise ValueError("the table lacks parameters of the model")
    return out
