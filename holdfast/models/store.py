"""A file-based registry of training runs and model versions, stored in a shared directory.

::

    runs/<run id>/                settings.json, the model, and Parquet tables of metrics and curves
    models/<name>/<n>.json        snapshot of all versions and their stages after the model's n-th change
    comparisons/<name>/<n>.json   the n-th comparison of two versions, and its promotion decision
"""

from __future__ import annotations

import re
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.classifier import Classifier
from holdfast.sources.files import Folder

STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"


@dataclass(frozen=True)
class Run:
    """The artifacts of a single training run."""

    id: str
    folder: Folder

    def save_model(self, model: Classifier) -> None:
        model.save(self.folder / "model")

    def model(self) -> Classifier:
        return Classifier.load(self.folder / "model")

    def classes(self) -> list:
        """Return the labels for the class indices in the run's tables, without loading the model."""
        return [
            label
            for label, _ in self.folder.read_json("model/model.json")["class_sizes"]
        ]

    def save_table(self, name: str, rows: DataFrame) -> None:
        rows.write.parquet((self.folder / name).path)

    def table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def settings(self) -> dict:
        return self.folder.read_json("settings.json")


@dataclass(frozen=True)
class ModelVersion:
    version: int
    stage: str
    run_id: str


class ModelStore:
    """A model registry. Each change is a single new file, so an interrupted job leaves the stages unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def start_run(self, name: str, settings: dict) -> Run:
        started_at = datetime.now(timezone.utc)
        run = self.run(
            f"{_validate_name(name)}-{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        run.folder.write_json("settings.json", settings)
        return run

    def run(self, run_id: str) -> Run:
        return Run(run_id, self._root / f"runs/{run_id}")

    def runs(self) -> list[Run]:
        """Return all runs, including incomplete ones, ordered by name and then start time."""
        return [self.run(run_id) for run_id in (self._root / "runs").names()]

    def versions(self, name: str) -> list[ModelVersion]:
        return self._state(name)[1]

    def staged(self, name: str, stage: str = STAGING) -> ModelVersion:
        """Return the latest version in the given stage."""
        matches = [version for version in self.versions(name) if version.stage == stage]
        if not matches:
            raise LookupError(f"model {name} has no version in {stage}")
        return matches[-1]

    def load(self, name: str, stage: str = STAGING) -> tuple[ModelVersion, Classifier]:
        version = self.staged(name, stage)
        return version, self.run(version.run_id).model()

    def register(self, name: str, run: Run) -> ModelVersion:
        """Register the run's model as the next version of ``name`` in Staging, archiving the previous one there."""
        if not (run.folder / "model/model.json").exists():
            raise ValueError(f"run {run.id} has no saved model")
        revision, versions = self._state(name)
        new_version = ModelVersion(len(versions) + 1, STAGING, run.id)
        self._record(name, revision, [*versions, new_version], new_version)
        return new_version

    def move(self, name: str, version: int, stage: str) -> None:
        """Transition a version to the given stage, archiving the version previously in that stage."""
        revision, versions = self._state(name)
        if stage not in (STAGING, PRODUCTION, ARCHIVED):
            raise ValueError(f"unknown stage {stage}")
        if not 1 <= version <= len(versions):
            raise LookupError(f"model {name} has no version {version}")
        self._record(
            name, revision, versions, replace(versions[version - 1], stage=stage)
        )

    def comparisons(self, name: str) -> list[dict]:
        folder = self._comparisons(name)
        return [folder.read_json(file) for file in folder.names()]

    def record_comparison(self, name: str, comparison: dict) -> None:
        folder = self._comparisons(name)
        folder.write_json(f"{len(folder.names()) + 1:08d}.json", comparison)

    def _comparisons(self, name: str) -> Folder:
        return self._root / f"comparisons/{_validate_name(name)}"

    def _history(self, name: str) -> Folder:
        return self._root / f"models/{_validate_name(name)}"

    def _state(self, name: str) -> tuple[int, list[ModelVersion]]:
        history = self._history(name)
        snapshots = history.names()
        return len(snapshots), (
            [ModelVersion(**fields) for fields in history.read_json(snapshots[-1])]
            if snapshots
            else []
        )

    def _record(
        self,
        name: str,
        revision: int,
        versions: list[ModelVersion],
        updated: ModelVersion,
    ) -> None:
        """Write the next snapshot. Fails rather than overwriting another job's concurrent update to the model."""
        snapshot = [
            replace(other, stage=ARCHIVED) if other.stage == updated.stage else other
            for other in versions
        ]
        snapshot[updated.version - 1] = updated
        self._history(name).write_json(
            f"{revision + 1:08d}.json", [asdict(version) for version in snapshot]
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '_', '.' and '-'"
        )
    return name
