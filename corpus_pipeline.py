"""From raw documents to a training mix, in five stages that each work on all the documents the last one kept.

    python corpus_pipeline.py <folder of source tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.decontaminate import without_benchmark
from clearwell.llm.line_templates import without_boilerplate
from clearwell.llm.mixing import text_topic, with_mix
from clearwell.llm.near_text import near_texts
from clearwell.llm.quality import fit_quality, training_labels, with_quality
from clearwell.session import work_dir
from clearwell.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.7 or more."""
    model = fit_quality(docs, training_labels(table(spark, sf_dir, "labels")))
    return with_quality(docs, model).where("score >= 0.7").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across the corpus; those that had no other line go."""
    cut = without_boilerplate(docs).where("n_dropped = 0 or trim(text) != ''")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_texts(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more than in the corpus."""
    return with_mix(docs.withColumn("topic", text_topic(F.col("text")))).where("sampled")


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``documents``; every stage is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
