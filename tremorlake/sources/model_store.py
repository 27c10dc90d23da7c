"""Versioned storage of fitted models as small JSON files. Model size does not grow with the training data."""

from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from tremorlake.sources.files import FileSystemClient, make_file_timestamp

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a JSON-serializable dataclass as a new model version under ``path``. Earlier versions are retained."""
    FileSystemClient(spark, path).write_note(
        f"{path}/model-{make_file_timestamp()}.json", asdict(model)
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the latest model version under ``path``."""
    fs = FileSystemClient(spark, path)
    versions = [
        name
        for name in fs.names(path)
        if name.startswith("model-") and name.endswith(".json")
    ]
    if not versions:
        raise FileNotFoundError(f"there is no model in {path}")
    return model_class(**fs.read_note(f"{path}/{max(versions)}"))
