"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes (spark, docs, data_dir) and returns what it keeps; data_dir holds the
labels and the benchmark beside the documents. All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldline.llm.decontamination import drop_contaminated
from fieldline.llm.packing import pack_report
from fieldline.llm.pii import remove_personal_data
from fieldline.llm.quality_model import fit_quality, keep_good
from fieldline.llm.simhash import drop_near_duplicates
from fieldline.session import work_path


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a network trained on the labelled ones rejects."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take personal data, and terms that give it away, out of the texts."""
    return remove_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_report(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("PII", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = work_path(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
