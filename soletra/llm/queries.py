"""Named queries that run the operators with default settings on the full tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.llm import (
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from soletra.llm.corpus import in_fold, read_table, to_non_null_text


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span count per base kind, a digest of those spans, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        F.sha2(serialize_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by section: its lead sentence and its paragraphs."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_section_tokens(
        documents, token_counts.split_lead_and_paragraphs(to_non_null_text())
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _predictions(scored_df: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (one of five)."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(toxicity.score_toxicity(documents, model), held_out, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the `held_out` fold (one of four)."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality_classifier.fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(
        quality_classifier.score_quality(documents, model), held_out, 0.7
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.build_mixing_plan(
        documents, mixing.build_tempered_weight_table(documents)
    )
    return plan.selectExpr(
        "doc_id",
        "n_tokens",
        "domain",
        "array_max(posteriors) AS posterior",
        "rate",
        "copies",
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = packing.tokenize_into_pieces(documents)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` of all documents for 2048-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    results = quality_rules.evaluate_quality_rules(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")
