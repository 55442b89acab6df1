"""From crawled documents to encoded training text, in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
long strings that occur more than once are cut out, documents that hold
benchmark passages go, and the rest is encoded to token ids.  Every stage
takes ``(spark, docs, tables_dir)``; its result is written to the shared
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.decontamination import remove_contaminated
from adlens.llm.near_duplicates import keep_one_of_each
from adlens.llm.quality import keep_good_documents
from adlens.llm.repeated_text import remove_repeats
from adlens.llm.tokenization import encode_texts, read_tokenizer
from adlens.session import work_path
from adlens.sources.tables import read_table

PASSAGE_BYTES = 240  # 99 of 100 stretches of 50 words are longer


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of some 50 words and more that occur more than once."""
    return remove_repeats(docs, length=PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, read_tokenizer())


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the encoded documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
