"""Save and load versioned MLlib pipelines in a directory. The highest version is the current one."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from hangarcast.sources.filesystem import FileSystem


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, directory: str) -> None:
    """Atomically save a pipeline as a new version, retaining earlier versions."""
    fs = FileSystem(spark, directory)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    pipeline.save(f"{fs.root}/{staging_dir}")
    latest = max(fs.glob("pipeline-*"), default="pipeline-0")
    fs.move(staging_dir, f"pipeline-{int(latest.removeprefix('pipeline-')) + 1:06d}")


def load_pipeline(spark: SparkSession, directory: str) -> PipelineModel:
    """Load the latest pipeline version."""
    fs = FileSystem(spark, directory)
    if not (versions := fs.glob("pipeline-*")):
        raise FileNotFoundError(f"no pipeline has been saved in {directory}")
    return PipelineModel.load(f"{fs.root}/{max(versions)}")
