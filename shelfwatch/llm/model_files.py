"""Saves and loads fitted models on any Spark-accessible storage, so they can be reused across corpora.

Each model is saved to a new folder as Parquet tables plus a small `model.json` manifest. The manifest is written last,
so an interrupted save cannot be loaded. Overwriting an existing model raises an error.
"""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.arrays import to_list_array
from shelfwatch.llm.frames import write_table
from shelfwatch.llm.katz import KatzModel, NgramLevel, NgramKeyEncoding, UnigramStats
from shelfwatch.llm.language import BUCKETS, LanguageModel
from shelfwatch.llm.toxicity import ToxicityModel
from shelfwatch.llm.whitening import WhiteningModel
from shelfwatch.sources.filesystem import FileSystem

MANIFEST = "model.json"


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the codewords, their decoding weights, and one row of n-gram weights per bit."""
    num_bits = len(model.weights)
    weights = pa.table(
        {
            "bit": np.arange(num_bits),
            "weights": to_list_array(model.weights.ravel(), np.full(num_bits, BUCKETS)),
        }
    )
    metadata = {
        "languages": model.languages,
        "codewords": model.codewords.tolist(),
        "trust": model.trust.tolist(),
    }
    _save_model(
        spark, folder, "language", metadata, {"weights": spark.createDataFrame(weights)}
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `save_language_model`."""
    metadata = _read_manifest(spark, folder, "language")
    table = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("bit")
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), BUCKETS)
    )
    shape = len(metadata["languages"]), len(table)
    codewords, decoding_weights = (
        np.reshape(metadata[name], shape) for name in ("codewords", "trust")
    )
    return LanguageModel(metadata["languages"], codewords, decoding_weights, weights)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save one row per toxic feature. Features are hashed, so the saved files contain no abusive text."""
    weights = spark.createDataFrame(
        pa.table({"feature": model.features.view(np.int64), "weight": model.weights})
    )
    _save_model(
        spark,
        folder,
        "toxicity",
        {"bias": model.bias, "leak": model.leak},
        {"weights": weights},
    )


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity_model`."""
    metadata = _read_manifest(spark, folder, "toxicity")
    table = spark.read.parquet(f"{folder}/weights").toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(
        features[order],
        table["weight"].to_numpy()[order],
        metadata["bias"],
        metadata["leak"],
    )


def save_katz_model(spark: SparkSession, model: KatzModel, folder: str) -> None:
    """Copy the model's partitioned tables from scratch space to `folder` without collecting them to the driver."""
    tables = {"vocabulary": model.vocabulary}
    for order, level in enumerate(model.levels, 2):
        tables |= {f"counts{order}": level.counts, f"contexts{order}": level.contexts}
    metadata = {
        "numbering": model.numbering._asdict(),
        "unigrams": model.unigrams._asdict()
        | {"discounts": model.unigrams.discounts.tolist()},
        "discounts": [level.discounts.tolist() for level in model.levels],
    }
    _save_model(spark, folder, "katz", metadata, tables)


def load_katz_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model saved by `save_katz_model`. Its tables are read lazily, when texts are scored."""
    metadata = _read_manifest(spark, folder, "katz")

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    unigrams = UnigramStats(
        **metadata["unigrams"]
        | {"discounts": np.array(metadata["unigrams"]["discounts"])}
    )
    levels = (
        NgramLevel(
            read_table(f"counts{order}"),
            read_table(f"contexts{order}"),
            np.array(discounts),
        )
        for order, discounts in enumerate(metadata["discounts"], 2)
    )
    return KatzModel(
        read_table("vocabulary"),
        NgramKeyEncoding(**metadata["numbering"]),
        unigrams,
        tuple(levels),
    )


def save_whitening(
    spark: SparkSession, model: WhiteningModel, scale: float, folder: str
) -> None:
    """Save one row per component, along with the fixed-point `scale` used to fit the model."""
    axes = to_list_array(model.axes.ravel(), np.full(len(model.axes), len(model.sums)))
    components = pa.table(
        {
            "component": np.arange(len(axes)),
            "eigenvalue": model.eigenvalues,
            "axis": axes,
        }
    )
    metadata = {
        "count": model.count,
        "sums": model.sums,
        "total_variance": model.total_variance,
        "scale": scale,
    }
    _save_model(
        spark,
        folder,
        "whitening",
        metadata,
        {"components": spark.createDataFrame(components)},
    )


def load_whitening(spark: SparkSession, folder: str) -> tuple[WhiteningModel, float]:
    """Load the model and scale saved by `save_whitening`."""
    metadata = _read_manifest(spark, folder, "whitening")
    table = spark.read.parquet(f"{folder}/components").toArrow().sort_by("component")
    axes = np.reshape(table["axis"].to_pylist(), (len(table), len(metadata["sums"])))
    model = WhiteningModel(
        metadata["count"],
        metadata["sums"],
        table["eigenvalue"].to_numpy(),
        axes,
        metadata["total_variance"],
    )
    return model, metadata["scale"]


def _save_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    metadata: Mapping,
    tables: Mapping[str, DataFrame],
) -> None:
    fs = FileSystem(spark)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
    with fs.create(f"{folder}/{MANIFEST}") as file:
        file.write(json.dumps({"kind": kind, **metadata}))


def _read_manifest(spark: SparkSession, folder: str, kind: str) -> dict:
    fs = FileSystem(spark)
    path = f"{folder}/{MANIFEST}"
    metadata = json.loads(fs.read_text(path)) if fs.exists(path) else {}
    if metadata.get("kind") != kind:
        raise ValueError(f"{folder} holds no complete {kind} model")
    return metadata
