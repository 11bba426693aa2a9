"""Turn raw documents into token ids for training, in five stages.

Documents that fail the quality rules, near duplicates and documents with benchmark
passages are removed; personal data is masked; what is left is encoded.  Every stage
is written and read again before the next one, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.decontamination import contamination
from vaultflow.llm.near_duplicates import drop_near_duplicates
from vaultflow.llm.personal_data import mask_personal_data
from vaultflow.llm.pieces import tokenizer_file
from vaultflow.llm.quality import keep_good_documents
from vaultflow.llm.sentencepiece_codec import encode
from vaultflow.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    checked = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return checked.where("not benchmark_hits.contaminated").drop("benchmark_hits")


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the encoded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
