"""File-based tracking store for the run history, saved models and registered model versions."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType, StructType

from hangarcast.ml.saved_model import SavedModel, export_pipeline, with_optional_columns
from hangarcast.parallel import map_concurrently, run_concurrently
from hangarcast.sources.filesystem import FileSystem
from hangarcast.sources.schemas import SAVED_MODELS
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.tables import FleetTables, create_local_dataframe
from hangarcast.tracking import model_reports
from hangarcast.tracking.history import Run, RunHistory
from hangarcast.tracking.run_reports import FINAL

MODELS = (
    StructType(
        [SAVED_MODELS[name] for name in ("run_id", "family", "weights", "nodes")]
    )
    .add("features", ArrayType(StringType()))
    .add("pipeline_path", StringType())
)
VERSIONS = StructType([SAVED_MODELS[name] for name in ("run_id", "name", "version")])


class _AppendOnlyLog:
    """A small append-only log of strings, stored as sequentially numbered files in a directory."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._files = FileSystem(spark, log_dir)

    def entries(self) -> list[str]:
        return [
            self._files.read_text(name) for name in sorted(self._files.glob("*.txt"))
        ]

    def add(self, entry: str) -> None:
        self._files.publish_text(f"{len(self._files.glob('*.txt')):06d}.txt", entry)


class ModelRegistry:
    """Registry of saved models and their versions. Both tables are append-only, so versions are immutable."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark, self.folder = spark, store_dir
        self._models = StoredTable(spark, f"{store_dir}/models")
        self._versions = StoredTable(spark, f"{store_dir}/versions")
        self._linked_tables = _AppendOnlyLog(spark, f"{store_dir}/linked_tables")

    def models(self) -> DataFrame:
        models = self._read(self._models, MODELS)
        for path in self._linked_tables.entries():
            linked_models = with_optional_columns(
                self.spark.read.schema(SAVED_MODELS).parquet(path)
            )
            models = models.unionByName(
                linked_models.select(*MODELS.names).join(models, "run_id", "left_anti")
            )
        return models

    def versions(self) -> DataFrame:
        return self._read(self._versions, VERSIONS)

    def read(self) -> DataFrame:
        """Return every model with its name and version, which are null for unregistered models."""
        models_with_versions = self.models().join(self.versions(), "run_id", "left")
        return models_with_versions.select(
            *SAVED_MODELS.names, "features", "pipeline_path"
        )

    def append(self, models: DataFrame) -> None:
        """Import saved models and their versions, skipping run IDs that are already present."""
        incoming_models = with_optional_columns(models).select(*MODELS.names)
        self._models.append(incoming_models.join(self.models(), "run_id", "left_anti"))
        self._take_over_versions(models)

    def link(self, path: str) -> None:
        """Like `append`, but read the models in place instead of copying them. The table must remain at `path`."""
        if path not in self._linked_tables.entries():
            self._linked_tables.add(path)
        self._take_over_versions(self.spark.read.schema(SAVED_MODELS).parquet(path))

    def _take_over_versions(self, models: DataFrame) -> None:
        self._versions.append(
            model_reports.registered_versions(models).join(
                self.versions(), "run_id", "left_anti"
            )
        )

    def save(self, *run_pipelines: tuple[Run, PipelineModel]) -> None:
        """Save each run's pipeline and append it, with its feature order, to the models table."""

        def save_pipeline(item: tuple[Run, PipelineModel]) -> dict:
            run, pipeline = item
            path = self.pipeline_path(run.run_id)
            pipeline.save(path)
            return {
                "run_id": run.run_id,
                "family": run.family,
                **export_pipeline(self.spark, pipeline, path),
            }

        rows = map_concurrently(self.spark, save_pipeline, run_pipelines)
        self._models.append(
            create_local_dataframe(self.spark, rows, MODELS).coalesce(1)
        )

    def pipeline_path(self, run_id: str) -> str:
        """Return the `PipelineModel.load` path for a pipeline saved by this registry."""
        return f"{self.folder}/pipelines/{run_id}"

    def register(self, runs: DataFrame, include_orphans: bool = False) -> None:
        """Register the unregistered models of `runs` as new versions under their family name, oldest first.

        With `include_orphans`, unregistered models with no matching row in `runs` are registered last.
        """
        versions = self.versions()
        pending = (
            self.models()
            .join(versions, "run_id", "left_anti")
            .join(
                runs.select("run_id", "started_at"),
                "run_id",
                "left" if include_orphans else "inner",
            )
        )
        if not pending.isEmpty():
            self._versions.append(model_reports.next_versions(pending, versions))

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """Load a registered model, defaulting to its latest version."""
        matching_versions = self.versions().filter(col("name") == name)
        if version is not None:
            matching_versions = matching_versions.filter(col("version") == version)
        version_row = model_reports.latest_versions(matching_versions).first()
        if version_row is None:
            raise LookupError(
                f"no model {name!r} of version {version or 'any'} in {self.folder}"
            )
        return SavedModel.first_of(
            self.read().filter(col("run_id") == version_row.run_id)
        )

    def _read(self, table: StoredTable, schema: StructType) -> DataFrame:
        return (
            table.read()
            if table.exists
            else create_local_dataframe(self.spark, [], schema)
        )


class ModelStore:
    """A run `history` and a model `registry` stored under one directory."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.spark = spark
        self.history = RunHistory(spark, f"{store_dir}/runs")
        self.registry = ModelRegistry(spark, store_dir)
        self._promotions = _AppendOnlyLog(spark, f"{store_dir}/promotions")

    @property
    def runs(self) -> DataFrame:
        return self.history.read()

    @property
    def models(self) -> DataFrame:
        return self.registry.read()

    def adopt(self, tables: FleetTables) -> "ModelStore":
        """Idempotently import existing runs and link their models, without modifying either source table."""
        link_models = partial(self.registry.link, tables.path("saved_models"))
        run_concurrently(
            self.spark, partial(self.history.append, tables.runs), link_models
        )
        return self

    def save_and_record(self, *run_pipelines: tuple[Run, PipelineModel]) -> None:
        """Save models before recording their runs, so an interrupted job never leaves a run without its model."""
        self.registry.save(*run_pipelines)
        self.history.record(*(run for run, _ in run_pipelines))

    def promote(self, run_id: str) -> None:
        """Make a run's saved model the active model until the next promotion, regardless of other runs' metrics."""
        self._promotions.add(run_id)

    def model_in_use(self, require_metric: bool = True) -> DataFrame:
        """Return the last promoted model or, if none was promoted, the best saved final model (at most one row)."""
        runs = self.history.read(FINAL)
        if promoted_run_ids := self._promotions.entries():
            runs = runs.filter(col("run_id") == promoted_run_ids[-1])
            require_metric = False
        return model_reports.best_saved_model(runs, self.models, require_metric)

    def best_model(self, require_metric: bool = True) -> SavedModel | None:
        """Load the active model for scoring, or return None if there isn't one."""
        return SavedModel.first_of(self.model_in_use(require_metric))


def resolve_tracking_source(
    tables: FleetTables, store_dir: str | None
) -> ModelStore | FleetTables:
    """Return the source of `runs` and `models`: the store at `store_dir` if given, otherwise the fleet tables."""
    return tables if store_dir is None else ModelStore(tables.spark, str(store_dir))


def model_in_use(tables: FleetTables, store_dir: str | None) -> DataFrame:
    """Return the active model (at most one row) from `store_dir` if given, otherwise from the fleet tables."""
    if store_dir is None:
        return model_reports.best_saved_model(tables.runs, tables.models)
    return ModelStore(tables.spark, str(store_dir)).model_in_use()
