"""The corpus pipeline: from raw documents to a mixed training set in five stages.

Each stage takes all documents that the one before it kept, and its result is written as
Parquet and read again before the next. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm import decontaminate, jobs, line_dedup, mixing, ngram_join, perplexity_filter
from millwatch.llm.tables import stored

#: Shares of tokens after mixing; texts of poor quality are gone by then.
MIX = {"clean": 0.95, "toxic": 0.05}


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents too surprising to a model of trusted text."""
    trusted = jobs.trusted_ids(jobs.table(spark, sf_dir, "labels"))
    return perplexity_filter.judge_quality(docs, trusted).filter("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that occur more than once in the corpus out of all places but the first. Short
    ones, such as headings, go only as part of a longer repeated passage."""
    return line_dedup.without_repeated_lines(docs, min_alone=40)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = ngram_join.group_similar(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontaminate.without_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its `rate` and the number of `copies` to train on, the rate rounded up
    or down by a hash of the id; documents with no copy go. Columns of these names are replaced."""
    labels = jobs.labelled_domains(jobs.table(spark, sf_dir, "labels"))
    rates = mixing.fit_rates(docs, labels, MIX).select("doc_id", "rate")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rates = rates.withColumn("copies", F.floor(F.col("rate") + chance)).filter("copies > 0")
    docs = docs.drop("rate", "copies")
    return docs.join(rates, "doc_id").select(*docs.columns, "rate", "copies")


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
