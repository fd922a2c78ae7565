"""Gradient-boosted trees that score rows from 0 to 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted(rows: DataFrame, features: Sequence[str], trees: int = 12, depth: int = 3, calibrate: bool = False,
           seed: int = 7) -> PipelineModel | None:
    """Trees fitted on ``features`` and ``label`` (0 or 1) of ``rows``; None unless both labels occur.

    With ``calibrate``, a quarter of the rows, chosen by ``fold`` (0 to 3), fits an isotonic regression
    from the trees' probability to the label instead of the trees, if it holds both labels as well.
    """
    seen = {(r[0], r[1]) for r in rows.select("fold" if calibrate else F.lit(1), F.col("label").cast("int")).distinct().collect()}
    held = calibrate and {y for fold, y in seen if fold == 0} == {0, 1} == {y for fold, y in seen if fold}
    if {y for _, y in seen} != {0, 1}:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    rows = rows.withColumn("label", F.col("label").cast("double"))
    model = GBTClassifier(featuresCol="_features", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, minInstancesPerNode=10).fit(
        assembler.transform(rows.where("fold != 0") if held else rows))
    if not held:
        return PipelineModel([assembler, model])
    scored = scores(PipelineModel([assembler, model]), rows.where("fold = 0"))
    return PipelineModel([assembler, model, IsotonicRegression(featuresCol="_chance", predictionCol="_calibrated").fit(scored)])


def scores(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``; 0.5 for all if there is no model."""
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    *before, last = model.stages
    calibrated = last.getPredictionCol() == "_calibrated"
    out = PipelineModel(before if calibrated else model.stages).transform(rows)
    out = out.withColumn("_chance", vector_to_array("probability")[1])
    if calibrated:
        out = last.transform(out)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_calibrated" if calibrated else "_chance")))
    return out.select(*rows.columns, *(["_chance"] if "label" in rows.columns else []), score.alias("score"))
