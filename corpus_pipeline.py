"""From raw documents to a mixed, encoded training corpus, in five stages.

Each stage takes the documents that the one before it kept; ``run`` writes every stage's result to
the session's shared folder and reads it again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.lines import drop_repeated_lines
from classlens.llm.mixing import take_mix
from classlens.llm.pieces import default_model_file, encode_texts
from classlens.llm.similar import one_of_each_component
from classlens.llm.toxicity import drop_toxic
from classlens.sources.workspace import fresh_path

#: Characters of words that an encoding worker remembers, and bytes of text that it encodes at once. Earlier stages
#: leave executors with full heaps, so the encoder takes less memory here than it does alone.
ENCODER_TEXT = 1 << 21


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(drop_repeated_lines(docs)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_component(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return measured(take_mix(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, default_model_file(), remembered=ENCODER_TEXT, together=ENCODER_TEXT)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
