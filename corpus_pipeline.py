"""Corpus preparation pipeline: filter, deduplicate, redact, mix and pack raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the
dataset directory. Every stage except the last preserves the document schema.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.llm import mixing, packing, pii, quality_rules, simhash
from soletra.llm.corpus import read_table
from soletra.storage import stage_to_parquet, staging


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by an isolation forest calibrated on the dataset's labels."""
    return quality_rules.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep the one with the lowest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII without dropping any documents."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources to weights proportional to sqrt(size). Upsampling would reintroduce duplicates."""
    return mixing.mix_documents(
        docs,
        mixing.build_tempered_weight_table(docs),
        settings=mixing.MixSettings(max_rate=1.0),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and pack them into 2048-token sequences, with token IDs and a checksum per chunk."""
    return packing.pack_pieces(packing.tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the dataset's documents.

    Each stage's output is written as Parquet to shared scratch storage and deleted once the next stage completes.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(staging(stage(spark, docs, sf_dir), name))
        return stage_to_parquet(final_stage(spark, docs, sf_dir), final_name)
