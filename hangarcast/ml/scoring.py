"""Score feature rows with saved models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from hangarcast.ml.fitting import with_prediction
from hangarcast.ml.saved_model import SavedModel
from hangarcast.operators.joins import union_all
from hangarcast.sources.workspace import stage_as_parquet

# Limits on the tree nodes and models sent to each executor per pass (about 40 MB at most). A forest
# within the search ranges has up to 100,303 nodes. Additional models are scored in later passes.
NODES_PER_PASS = 1_000_000
MODELS_PER_PASS = 32


def _build_score_struct(model: SavedModel | None, score: Column) -> Column:
    id_fields = {
        "run_id": "string",
        "family": "string",
        "name": "string",
        "version": "bigint",
    }
    return struct(
        *(
            lit(getattr(model, field, None)).cast(dtype).alias(field)
            for field, dtype in id_fields.items()
        ),
        score.cast("double").alias("score"),
    )


def _apply_models(df: DataFrame, models: list[SavedModel]) -> DataFrame:
    if not models:
        return df.select(
            "*", inline(array(_build_score_struct(None, lit(None))))
        ).limit(0)
    scored, score_structs = df, []
    for index, model in enumerate(models):
        scored = model.with_score(scored, f"_score_{index}")
        score_structs.append(_build_score_struct(model, col(f"_score_{index}")))
    return scored.select(*df.columns, inline(array(*score_structs)))


def classify(df: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add the model's identifier columns, `score` and `prediction`. The result is empty if `model` is None."""
    return with_prediction(_apply_models(df, [] if model is None else [model]))


def classify_with_models(
    df: DataFrame, models: DataFrame, nodes_per_pass: int = NODES_PER_PASS
) -> DataFrame:
    """Like `classify`, but for a table of models, returning one row per input row and model.

    Each full batch is scored and staged before the next is loaded, so only one batch of models is held in memory.
    """
    staged_dfs, batch = [], []
    for model in SavedModel.each_of(models):
        is_full = (
            len(batch) == MODELS_PER_PASS
            or sum(len(m.nodes) for m in (*batch, model)) > nodes_per_pass
        )
        if batch and is_full:
            staged_dfs.append(stage_as_parquet(_apply_models(df, batch), "scores"))
            batch = []
        batch.append(model)
    return with_prediction(union_all([*staged_dfs, _apply_models(df, batch)]))
