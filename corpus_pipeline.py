"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept. Stages are written as Parquet,
so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import language_id, packing
from rillet.llm.line_dedup import drop_repeated_runs
from rillet.llm.ngram_join import near_duplicates
from rillet.llm.queries import SEPARATOR_ID, SEQUENCE_TOKENS, WORD_TOKENIZER, tokenizer_path
from rillet.llm.word_tokens import read_tokenizer
from rillet.session import scratch_path
from rillet.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, and those without letters."""
    model = language_id.train(language_id.training_fragments(docs))
    return language_id.keep_known_languages(docs, model)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long passages, and the scraps left of near copies.

    Two equally long texts that share six sevenths of their words are alike by 0.75, the bound
    for near duplicates. So a text that keeps under a seventh of itself was a near copy, and
    what is left of it goes too.
    """
    length = F.length("text").cast("bigint")
    shorter = drop_repeated_runs(docs.withColumn("_whole", length)).withColumn("n_chars", length)
    scrap = (F.col("n_removed") > 0) & (
        (F.col("n_chars") * 7 < F.col("_whole")) | ~F.col("text").rlike(r"\S")
    )
    return shorter.where(~scrap).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of every document in a training sequence."""
    definition = read_tokenizer(tokenizer_path(WORD_TOKENIZER))
    pieces = packing.token_pieces(docs, definition, SEQUENCE_TOKENS, SEPARATOR_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
