"""Three-stage pipeline from raw CSV to a saved model; each stage reads the previous output."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rarescreen.layout import FEATURES
from rarescreen.models.learners import BoostedTrees
from rarescreen.plans.boosting import train_from_vectors
from rarescreen.plans.conversion import convert_csv
from rarescreen.plans.features import build_features
from rarescreen.reporting import log
from rarescreen.runtime import create_small_table
from rarescreen.sources.tables import write_parquet

STAGES = ("convert", "encode", "train")


def run_workflow(
    spark: SparkSession,
    csv_path: str,
    work_path: str,
    stage: str | None = None,
    resume: bool = False,
    fraction: float = 0.3,
) -> None:
    """Run CSV conversion, feature encoding and model training, or only the given ``stage``."""
    workflow = Workflow(spark, csv_path, work_path, fraction=fraction)
    if stage:
        workflow.run_stage(stage)
    else:
        workflow.run(resume)


class Workflow:
    """A resumable pipeline that writes all of its output under one directory.

    The outputs are ``applications``, ``vectors``, ``encoders``, ``model`` and ``scores``, plus a
    ``progress`` table with the number of completed stages. Starting a stage resets progress to that
    stage, so stale downstream output from a previous run is never treated as current. The model is
    trained on a ``fraction`` of the labelled rows and uses the saved encoders to score new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        csv_path: str,
        work_path: str,
        learner: BoostedTrees = BoostedTrees(),
        fraction: float = 0.3,
    ):
        self._spark = spark
        self._csv_path = csv_path
        self._learner = learner
        self._work_path = work_path
        self._fraction = fraction

    def run(self, resume: bool = False) -> DataFrame:
        """Run all stages, skipping completed ones if ``resume`` is set, and return the scores."""
        for stage in STAGES[self.finished_stages() if resume else 0 :]:
            self.run_stage(stage)
        return self._spark.read.parquet(self._path("scores"))

    def run_stage(self, stage: str) -> None:
        """Run a single stage; all upstream stages must have completed."""
        stage_idx = STAGES.index(stage)
        num_finished = self.finished_stages()
        if num_finished < stage_idx:
            raise RuntimeError(
                f"stage {stage!r} needs stage {STAGES[num_finished]!r} to run first"
            )
        log.info("starting stage %r", stage)
        if num_finished > stage_idx:
            self._record(stage_idx)
        (self._convert, self._encode, self._train)[stage_idx]()
        self._record(stage_idx + 1)

    def finished_stages(self) -> int:
        try:
            progress_row = (
                self._spark.read.schema("finished int")
                .parquet(self._path("progress"))
                .first()
            )
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return progress_row.finished if progress_row else 0

    def _convert(self) -> None:
        convert_csv(self._spark, self._csv_path, self._path("applications"))

    def _encode(self) -> None:
        paths = map(self._path, ("applications", "vectors", "encoders"))
        build_features(self._spark, *paths, fill_gaps=True, ml_vectors=True)

    def _train(self) -> None:
        paths = map(self._path, ("vectors", "model"))
        result = train_from_vectors(
            self._spark,
            *paths,
            fraction=self._fraction,
            unique_ids=False,
            learner=self._learner,
        )
        write_parquet(result.scored.drop(FEATURES), self._path("scores"), replace=True)

    def _record(self, num_finished: int) -> None:
        progress_df = create_small_table(self._spark, [[num_finished]], "finished int")
        write_parquet(progress_df, self._path("progress"), replace=True)

    def _path(self, name: str) -> str:
        return f"{self._work_path}/{name}"
