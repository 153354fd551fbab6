"""The classifiers of remittance lines, saved and applied as one pipeline.

Lines are judged as headings, then as totals, then as items, and the last judgement
builds on the two before it. The steps between the classifiers are stages of the pipeline,
so whoever loads it gets classes from plain page lines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.operators import ocr
from clearwell.operators.models import ModelSpec, pipeline
from clearwell.session import cut_lineage

#: The inputs of each classifier, in the order in which the classifiers run.
INPUTS = {"heading": ocr.HEADING_INPUTS, "total": ocr.TOTAL_INPUTS, "item": ocr.ITEM_INPUTS}
_FOREST = ModelSpec("forest", {"trees": 30, "depth": 6}, weighted=True)


class LineStep(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the inputs of one classifier, or turns its output into ``<kind>_p`` and ``<kind>_pred``."""

    kind = Param(Params._dummy(), "kind", "heading, total or item", TypeConverters.toString)
    judged = Param(Params._dummy(), "judged", "whether the classifier has run", TypeConverters.toBoolean)

    def __init__(self, kind: str = "heading", judged: bool = False):
        super().__init__()
        self._set(kind=kind, judged=judged)

    def _transform(self, lines: DataFrame) -> DataFrame:
        kind = self.getOrDefault(self.kind)
        return _judged(lines, kind) if self.getOrDefault(self.judged) else _with_inputs(lines, kind)


def _with_inputs(lines: DataFrame, kind: str) -> DataFrame:
    if kind == "heading":
        lines = lines.withColumns(ocr.heading_flags())
    elif kind == "total":
        lines = lines.withColumns(ocr.total_flags())
    else:
        lines = ocr.line_item_inputs(lines, ocr.in_body(F.col("heading_pred") == 1, F.col("total_pred") == 1))
    return lines.withColumns({f"_in_{c}": F.col(c).cast("double") for c in INPUTS[kind]})


def _judged(lines: DataFrame, kind: str) -> DataFrame:
    p = F.col(f"{kind}_p")
    found = (p > 0.5).cast("int")
    if kind == "total":
        found = ocr.override_total(found, F.col("text"), F.col("cheque_amount"))
    return (
        lines.withColumn(f"{kind}_p", F.get(vector_to_array("probability"), 1)).withColumn(f"{kind}_pred", found)
        .drop("features", "rawPrediction", "probability", "prediction", *(f"_in_{c}" for c in INPUTS[kind]))
    )


def split_lines(lines: DataFrame, seed: int = 42, train_pct: int = 70) -> DataFrame:
    """Adds ``is_train``: pages go wholly to train (70%) or test by a seeded hash of the path."""
    return lines.withColumn("is_train", F.pmod(F.xxhash64(F.lit(seed), "file_path"), F.lit(100)) < train_pct)


def fit_lines(train: DataFrame, kinds: tuple[str, ...] = tuple(INPUTS), seed: int = 42) -> PipelineModel:
    """One pipeline that finds the lines of ``kinds``, learned from labelled lines.

    Both classes of a kind weigh the same, so that rare ones (headings, totals) are learned.
    """
    stages = []
    for kind in kinds:
        before = LineStep(kind=kind)
        rows = cut_lineage(before.transform(train).withColumn("_label", is_labelled(kind).cast("double")))
        share = min(max(rows.agg(F.avg("_label")).first()[0] or 0.0, 1e-9), 1 - 1e-9)
        rows = rows.withColumn("weight", F.when(F.col("_label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
        model = pipeline(_FOREST, [f"_in_{c}" for c in INPUTS[kind]], label_col="_label", seed=seed).fit(rows)
        after = LineStep(kind=kind, judged=True)
        train = after.transform(model.transform(rows.drop("_label", "weight")))
        stages += [before, *model.stages, after]
    return PipelineModel(stages)


def is_labelled(kind: str):
    """Whether a line is labelled as ``kind``; lines without a label are not."""
    return F.coalesce(F.col("line_class") == kind, F.lit(False))


def capture_by_model(lines: DataFrame) -> DataFrame:
    """Capture on classified remittance lines."""
    lines = lines.filter(F.col("page_type") == ocr.REMITTANCE_PAGE)
    return ocr.capture(lines, F.col("heading_pred") == 1, F.col("item_pred") == 1)


def capture_backtest(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """Per account: how captured cheques with lines classified by a model compare with their labels.

    ``pages`` are the pages to count, ``judged`` their classified lines. ``found`` are labelled item lines that the model
    found too, ``extra`` lines that only the model takes for items; ``closed_labels`` and ``closed`` are
    cheques whose captured amounts add up.
    """
    cheque = ["account_id", "ocr_header_id"]

    def closed(cap: DataFrame, name: str) -> DataFrame:
        sums = cap.groupBy(*cheque).agg(F.sum("amount").alias("s"), F.max("cheque_amount").alias("c"))
        return sums.select(*cheque, (F.col("s") == F.col("c")).alias(name))

    item, predicted = is_labelled("item"), F.col("item_pred") == 1
    lines = judged.groupBy(*cheque).agg(
        F.count_if(item).alias("item_lines"), F.count_if(item & predicted).alias("found"), F.count_if(~item & predicted).alias("extra"))
    per_cheque = (
        pages.select(*cheque).distinct().join(lines, cheque, "left")
        .join(closed(ocr.capture(judged, is_labelled("heading"), item), "closed_labels"), cheque, "left")
        .join(closed(capture_by_model(judged), "closed"), cheque, "left")
    )
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("item_lines", "found", "extra")}
    return per_cheque.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("cheques"), *sums.values(), F.count_if("closed_labels").alias("closed_labels"), F.count_if("closed").alias("closed"))
