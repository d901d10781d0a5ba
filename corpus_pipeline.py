"""From raw documents to packed training sequences, in stages that are each written out.

Toxic documents go, one document of each class of near copies stays, benchmark
passages are cut out, personal data gives way to placeholders, and what is left
is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import remove_benchmark
from tidemark.llm.jobs import read_table
from tidemark.llm.near_copies import keep_one_of_each_class
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import redact_personal_data
from tidemark.llm.tables import saved
from tidemark.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    settings = ToxicitySettings()
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), settings)
    return score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < settings.threshold).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each_class(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", cut_benchmark),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
