"""Portable (ONNX) form of a fitted tree ensemble and distributed scoring.

The ensemble is written as an ONNX graph whose inputs are the encoded
feature columns, each a one-column double tensor, concatenated into a
``TreeEnsembleRegressor`` (followed by ``Exp`` for the log-link Tweedie
model). Target encodings, imputation and indicators stay Spark joins and
expressions; the graph holds only the trees. Scoring runs ``onnxruntime``
inside ``mapInPandas``, one session per task.

The graph is serialised with a small protobuf wire-format writer covering
the handful of ONNX messages used here.
"""

from __future__ import annotations

import os
import struct
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from storepace.models.boosting import SpghModel
from storepace.models.explain import node_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DOUBLE = 11
_FLOAT = 1


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _len(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _varint(len(payload)) + payload


def _str(field: int, s: str) -> bytes:
    return _len(field, s.encode())


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(n)


def _ints(field: int, xs) -> bytes:
    return _len(field, b"".join(_varint(int(x)) for x in xs))


def _floats(field: int, xs) -> bytes:
    return _len(field, b"".join(struct.pack("<f", float(x)) for x in xs))


def _attr_ints(name: str, xs) -> bytes:
    return _str(1, name) + _ints(8, xs) + _int(20, 7)


def _attr_floats(name: str, xs) -> bytes:
    return _str(1, name) + _floats(7, xs) + _int(20, 6)


def _attr_strings(name: str, xs) -> bytes:
    return _str(1, name) + b"".join(_len(9, x.encode()) for x in xs) + _int(20, 8)


def _attr_int(name: str, n: int) -> bytes:
    return _str(1, name) + _int(3, n) + _int(20, 2)


def _attr_string(name: str, s: str) -> bytes:
    return _str(1, name) + _len(4, s.encode()) + _int(20, 3)


def _attr_double_tensor(name: str, xs) -> bytes:
    tensor = _ints(1, [len(xs)]) + _int(2, _DOUBLE) + _len(10, b"".join(struct.pack("<d", float(x)) for x in xs))
    return _str(1, name) + _len(5, tensor) + _int(20, 4)


def _node(op: str, inputs, outputs, attrs=(), domain: str = "") -> bytes:
    body = b"".join(_str(1, i) for i in inputs) + b"".join(_str(2, o) for o in outputs) + _str(4, op)
    body += b"".join(_len(5, a) for a in attrs)
    if domain:
        body += _str(7, domain)
    return body


def _value_info(name: str, elem: int, width: int) -> bytes:
    shape = _len(1, _str(2, "N")) + _len(1, _int(1, width))
    tensor = _int(1, elem) + _len(2, shape)
    return _str(1, name) + _len(2, _len(1, tensor))


def to_onnx(spark: SparkSession, model: SpghModel, model_path: str) -> bytes:
    """Serialise the model's trees as an ONNX graph over its encoded columns."""
    nodes = node_table(spark, model_path, model).orderBy("tree", "node").toPandas()
    names = model.featurizer.feature_names
    internal = nodes["left"] >= 0
    leaves = nodes[~internal]
    tree_attrs = [
        _attr_ints("nodes_treeids", nodes["tree"]),
        _attr_ints("nodes_nodeids", nodes["node"]),
        _attr_ints("nodes_featureids", nodes["feature"].where(internal, 0).fillna(0).astype(int)),
        _attr_strings("nodes_modes", ["BRANCH_LEQ" if x else "LEAF" for x in internal]),
        _attr_double_tensor("nodes_values_as_tensor", nodes["threshold"].where(internal, 0.0).fillna(0.0)),
        _attr_ints("nodes_truenodeids", nodes["left"].where(internal, 0)),
        _attr_ints("nodes_falsenodeids", nodes["right"].where(internal, 0)),
        _attr_ints("target_treeids", leaves["tree"]),
        _attr_ints("target_nodeids", leaves["node"]),
        _attr_ints("target_ids", [0] * len(leaves)),
        _attr_double_tensor("target_weights_as_tensor", leaves["value"] * leaves["tree_weight"]),
        _attr_double_tensor("base_values_as_tensor", [float(model.init_score)]),
        _attr_int("n_targets", 1),
        _attr_string("aggregate_function", "SUM"),
        _attr_string("post_transform", "NONE"),
    ]
    graph_nodes = [
        _node("Concat", names, ["X"], [_attr_int("axis", 1)]),
        _node("TreeEnsembleRegressor", ["X"], ["raw"], tree_attrs, domain="ai.onnx.ml"),
    ]
    if model.gbt is None:
        graph_nodes.append(_node("Exp", ["raw"], ["prediction"]))
    else:
        graph_nodes.append(_node("Identity", ["raw"], ["prediction"]))
    graph = b"".join(_len(1, n) for n in graph_nodes) + _str(2, "spgh")
    graph += b"".join(_len(11, _value_info(n, _DOUBLE, 1)) for n in names)
    graph += _len(12, _value_info("prediction", _FLOAT, 1))
    opsets = _len(8, _str(1, "") + _int(2, 13)) + _len(8, _str(1, "ai.onnx.ml") + _int(2, 3))
    return _int(1, 8) + _str(2, "storepace") + _len(7, graph) + opsets


def save_onnx(spark: SparkSession, payload: bytes, path: str) -> None:
    """Store the graph bytes as a one-row Parquet file (any shared file system)."""
    spark.createDataFrame([(bytearray(payload),)], "model binary").coalesce(1).write.mode("overwrite").parquet(path)


def load_onnx(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(path).first()["model"])


def score_onnx(payload: bytes, featurized: DataFrame, inputs: list[str], keys: list[str]) -> DataFrame:
    """Score rows with onnxruntime in every task, feeding each named input
    as an n x 1 double tensor (NULL becomes NaN)."""
    key_schema = ", ".join(f"{k} {featurized.schema[k].dataType.simpleString()}" for k in keys)

    def run(batches):
        import onnxruntime as ort

        sess = ort.InferenceSession(payload, providers=["CPUExecutionProvider"])
        for pdf in batches:
            feed = {n: pdf[n].astype("float64").to_numpy().reshape(-1, 1) for n in inputs}
            pred = sess.run(["prediction"], feed)[0].reshape(-1).astype("float64")
            out = pdf[keys].copy()
            out["prediction"] = pred
            yield out

    return featurized.select(*keys, *inputs).mapInPandas(run, f"{key_schema}, prediction double")


def export_and_score(spark: SparkSession, model: SpghModel, model_path: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    payload = to_onnx(spark, model, model_path)
    save_onnx(spark, payload, os.path.join(model_path, "portable"))
    payload = load_onnx(spark, os.path.join(model_path, "portable"))
    return score_onnx(payload, model.featurizer.transform(rows), model.featurizer.feature_names, keys)


