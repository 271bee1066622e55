"""Save and load trained models as small JSON files on any file system that Spark supports."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from siltline.storage.folders import FileSystemClient


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Atomically write a language identification or secret detection model to a new file."""
    fs_client = FileSystemClient(spark, path)
    if fs_client.exists(fs_client.root):
        raise FileExistsError(f"{path} exists")
    payload = {"kind": type(model).__name__, "fields": asdict(model)}
    fs_client.create_text(
        fs_client.root, json.dumps(payload, default=np.ndarray.tolist)
    )


def load_model_fields(spark: SparkSession, path: str, model_class: type) -> dict:
    """Load a saved model's fields, with tuples and arrays as lists. Raise ValueError on a model type mismatch."""
    payload = json.loads(FileSystemClient(spark, path).read_text(path))
    if payload.get("kind") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return payload["fields"]
