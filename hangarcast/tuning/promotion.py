"""Champion/challenger model promotion, evaluated on a shared holdout of recent days."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, lit
from pyspark.sql.types import StructType

from hangarcast.domain import DEFAULT_SEED
from hangarcast.ml.families import Family
from hangarcast.ml.fitting import (
    fit,
    evaluate_auc,
    repartition_for_training,
    with_rounded_score,
    with_score,
)
from hangarcast.ml.scoring import classify
from hangarcast.parallel import run_concurrently
from hangarcast.sources.tables import create_local_dataframe
from hangarcast.tracking.history import Batch, Run
from hangarcast.tracking.run_reports import FINAL
from hangarcast.tracking.store import ModelStore


class PromotionResult(NamedTuple):
    champion_run_id: str | None
    train_rows: int
    holdout_rows: int
    champion_pr: float | None
    challenger_pr: float | None
    challenger_roc: float | None
    promoted: bool

    def as_rows(self, spark: SparkSession) -> DataFrame:
        schema = """
            champion_run_id string, train_rows bigint, holdout_rows bigint,
            champion_pr double, challenger_pr double, challenger_roc double, promoted boolean
        """
        return create_local_dataframe(
            spark, [self._asdict()], StructType.fromDDL(schema)
        )


def challenge_champion(
    df: DataFrame,
    store: ModelStore,
    family: Family,
    holdout_days: int,
    horizon_days: int,
    seed: int = DEFAULT_SEED,
) -> PromotionResult:
    """Train a challenger and promote it if it beats the champion's PR AUC on the last `holdout_days` of `df`.

    The training window ends one horizon before the holdout, so holdout events cannot leak into training labels.
    The challenger's run is recorded whether or not it is promoted.
    """
    df = repartition_for_training(df)
    age_days = datediff(lit(df.agg(F.max("timeid")).first()[0]), "timeid")
    in_holdout = age_days < holdout_days
    in_training = age_days >= holdout_days + horizon_days
    train_rows, holdout_rows = df.agg(
        count_if(in_training), count_if(in_holdout)
    ).first()
    holdout_df = df.filter(in_holdout)
    batch = Batch(store.history)

    def evaluate_champion() -> tuple[str | None, float | None]:
        champion = store.best_model()
        if champion is None:
            return None, None
        return (
            champion.run_id,
            evaluate_auc(
                with_rounded_score(classify(holdout_df, champion))
            ).area_under_pr,
        )

    def train_challenger() -> tuple[Run, PipelineModel | None]:
        run = batch.new_run(FINAL, family.name, family.name, family.defaults)
        if train_rows == 0:
            return run.failed(), None
        model = fit(family, df.filter(in_training), seed=seed)
        return (
            run.finished(
                *evaluate_auc(with_rounded_score(with_score(model, holdout_df)))
            ),
            model,
        )

    (champion_run_id, champion_pr), (run, model) = run_concurrently(
        df.sparkSession, evaluate_champion, train_challenger
    )
    promoted = (
        None not in (champion_pr, run.area_under_pr) and run.area_under_pr > champion_pr
    )
    if promoted:
        store.save_and_record((run, model))
        store.registry.register(batch.refits())
        store.promote(run.run_id)
    else:
        store.history.record(run)
    return PromotionResult(
        champion_run_id,
        train_rows,
        holdout_rows,
        champion_pr,
        run.area_under_pr,
        run.area_under_roc,
        promoted,
    )
