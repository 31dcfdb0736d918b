"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins:

1. quality rules drop texts that are too short, repeat themselves or don't look like their language;
2. boilerplate removal takes out lines that a source repeats on many documents;
3. near-duplicate removal keeps one document of each group;
4. source mixing takes each document as often as its source's target asks for;
5. tokens turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.boilerplate import remove_boilerplate
from dimforge.llm.near_duplicates import drop_near_duplicates
from dimforge.llm.quality_rules import assess_quality
from dimforge.llm.source_mix import mix_sources
from dimforge.llm.staging import stage
from dimforge.llm.token_pieces import default_model, encode_and_decode
from dimforge.sources.tables import read_table

#: The name of the column in which a stage finds an operator's verdict; documents have none of this name.
VERDICT = "stage_verdict"
#: Documents that share this much of their five-word shingles are near-duplicates.
SIMILAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return assess_quality(docs, out=VERDICT).where(f"{VERDICT}.kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines; ``n_chars`` follows the text."""
    cleaned = remove_boilerplate(docs, out=VERDICT).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, similar_percent=SIMILAR_PERCENT)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    times = F.sequence(F.lit(1), F.col(f"{VERDICT}.times"))
    return mix_sources(docs, out=VERDICT).where(f"{VERDICT}.times > 0").withColumn(VERDICT, F.explode(times)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    coded = docs.withColumn(VERDICT, encode_and_decode(F.col("text"), default_model()))
    return coded.select(
        "doc_id", "lang", "source", F.col(f"{VERDICT}.ids").alias("token_ids"), F.size(f"{VERDICT}.ids").alias("n_tokens"),
        F.col(f"{VERDICT}.decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
