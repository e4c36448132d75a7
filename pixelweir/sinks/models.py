"""Atomic persistence of fitted models, so readers never see a partial save."""

import json
from pkgutil import resolve_name

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import MLReadable
from pyspark.sql import SparkSession

from pixelweir.ml.stages import Stage, import_name
from pixelweir.storage import VersionedOutput, literal, read_text_file, write_text_file

# A reader may still be loading an older version while newer ones are saved.
_RETAINED_VERSIONS = 3
_MANIFEST = "stages.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model has been saved at a path yet."""


class ModelStore:
    """Versioned storage for the model at a save path, including its feature extractor.

    A model is stored as a JSON manifest of its stages. A ``Stage`` has its parameters inlined in the manifest;
    any other stage, such as a Spark ML classifier, is saved to a folder next to it. Nothing is pickled.

    Each save writes a new version that atomically replaces the previous model once complete. A store
    deletes the outdated versions it wrote itself, but never anything that already existed at the path.
    """

    def __init__(self, spark: SparkSession, save_path: str):
        if not save_path:
            raise ValueError("save_path is required")
        self._spark = spark
        self._save_path = save_path
        self._versions = VersionedOutput(spark, f"{save_path}/version=")

    def reserve(self) -> str:
        """Reserve a version folder for a later save. Among concurrent saves, the latest reservation wins."""
        return self._versions.reserve()

    def save(self, model: PipelineModel, reserved_folder: str | None = None) -> None:
        with self._versions.writing(reserved_folder) as folder:
            entries = [
                _save_stage(stage, f"{folder}/stage-{i}")
                for i, stage in enumerate(model.stages)
            ]
            write_text_file(
                self._spark,
                f"{folder}/{_MANIFEST}",
                json.dumps(entries, default=import_name),
            )
        self._versions.drop_own(keep=_RETAINED_VERSIONS)

    def load(self) -> PipelineModel:
        folder = self._versions.newest()
        if folder is None:
            raise ModelNotFoundError(f"no model is saved at {self._save_path}")
        entries = json.loads(read_text_file(self._spark, f"{folder}/{_MANIFEST}"))
        return PipelineModel(
            [
                _load_stage(entry, f"{folder}/stage-{i}")
                for i, entry in enumerate(entries)
            ]
        )


def _save_stage(stage: Transformer, folder: str) -> dict:
    entry = {"class": import_name(type(stage))}
    if isinstance(stage, Stage):
        return entry | {"params": stage.param_values()}
    stage.save(folder)
    return entry


def _load_stage(entry: dict, folder: str) -> Transformer:
    stage_type = resolve_name(entry["class"])
    if issubclass(stage_type, Stage):
        return stage_type(**entry["params"])
    return stage_type.load(
        literal(folder) if issubclass(stage_type, MLReadable) else folder
    )
