"""Resample a corpus to target domain weights, where a document may belong to several domains.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the domains.
Projected gradient descent then finds per-document sampling rates at which each domain's expected token count
meets its target. Everything runs on DataFrames: only a few numbers per domain are collected, and data is always
pre-aggregated before it is grouped by domain, so a dominant source does not cause skew.

Any number of sources can have targets. Beyond `MAX_DOMAINS`, the lowest-weight sources share one classifier class
and are distinguished by label: a lookup table splits the tokens of that class so that each source gets its share.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError, require_columns
from soletra.llm.corpus import (
    MAX_BROADCAST_LABELS,
    repeat_rows,
    text_hash,
    select_texts,
    to_non_null_text,
)
from soletra.schema import DOUBLE, TEXT, table_schema
from soletra.session import small_frame
from soletra.storage import stage_to_parquet

MAX_DOMAINS = 512
# Fallback domain for labels without their own domain. Only used if it appears in the weights.
OTHER_DOMAIN = "(other)"
# Shared class for sources that have their own target but no class of their own.
TAIL_DOMAIN = "(tail)"
WORD_BUCKETS = 4096
# Candidate caps on a text's effective number of independent words, since naive Bayes is overconfident on long texts.
EVIDENCE_WORDS = (1, 2, 4, 8, 16, 32)
_STAGING_INTERVAL = 6
_ARGMAX_POSTERIOR_SQL = "int(array_position(posteriors, array_max(posteriors))) - 1"

type Weights = Mapping[str, float] | DataFrame


@dataclass(frozen=True)
class MixSettings:
    """Settings for domain assignment and sampling.

    `column` is the label column. `trust` is the prior probability that a document's label is correct; 0 ignores
    the label. `max_rate` caps the expected number of copies of a document.
    Without `total_tokens`, the mix is as large as the corpus, or as the scarcest domain allows.
    """

    column: str = "source"
    trust: float = 0.9
    max_rate: float = 4.0
    total_tokens: float | None = None
    tolerance: float = 1e-3
    max_steps: int = 60
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.trust < 1 or self.max_rate <= 0:
            raise InvalidRequestError(
                "trust must be at least 0 and below 1, and max_rate must be positive"
            )


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. For each of at most `WORD_BUCKETS` word buckets, `evidence` holds the log-likelihood ratio
    of each domain against the overall distribution. `evidence_words` caps a text's effective word count.
    """

    domains: Sequence[str]
    evidence: DataFrame
    evidence_words: int


def build_tempered_weight_table(
    documents: DataFrame, column: str = "source", exponent: float = 0.5
) -> DataFrame:
    """Return (label, weight) rows that rebalance a corpus: each non-null label's text bytes raised to `exponent`."""
    by_label = documents.groupBy(F.col(column).cast("string").alias("label"))
    sizes_df = by_label.agg(
        F.sum(F.octet_length(to_non_null_text())).alias("size")
    ).filter("label IS NOT NULL AND size > 0")
    return sizes_df.select("label", F.pow("size", exponent).alias("weight"))


def collect_tempered_weights(
    documents: DataFrame,
    column: str = "source",
    exponent: float = 0.5,
    max_domains: int | None = None,
) -> dict[str, float]:
    """Collect the result of `build_tempered_weight_table` into a dict.

    If there are more labels than `max_domains`, those with the lowest weights share one target as `OTHER_DOMAIN`.
    """
    weights_df = build_tempered_weight_table(documents, column, exponent)
    if max_domains is None:
        return dict(sorted(weights_df.collect()))
    if max_domains < 1:
        raise InvalidRequestError("a mix needs at least one domain")
    return _select_top_weights(weights_df, max_domains, OTHER_DOMAIN)[0]


def _select_top_weights(
    weights: DataFrame, limit: int, overflow_label: str
) -> tuple[dict[str, float], DataFrame | None]:
    """Return at most `limit` weights, and any rows summed under `overflow_label` to fit. Ties are broken by label."""
    top_rows = (
        weights.orderBy(F.col("label") != OTHER_DOMAIN, F.desc("weight"), "label")
        .limit(limit + 1)
        .collect()
    )
    if len(top_rows) <= limit:
        return dict(sorted(top_rows)), None
    top_weights = dict(
        sorted([row for row in top_rows if row.label != overflow_label][: limit - 1])
    )
    overflow_df = weights.filter(~F.col("label").isin(list(top_weights)))
    return (
        top_weights | {overflow_label: overflow_df.agg(F.sum("weight")).first()[0]},
        overflow_df,
    )


def _resolve_class_weights(
    spark: SparkSession, weights: Weights
) -> tuple[dict[str, float], DataFrame | None]:
    """Return the validated class weights, and the (label, weight) rows of any sources in `TAIL_DOMAIN`."""
    if isinstance(weights, Mapping):
        if weights and (min(weights.values()) < 0 or not any(weights.values())):
            raise InvalidRequestError(
                "give weights that are not negative and not all zero"
            )
        if len(weights) <= MAX_DOMAINS:
            return dict(weights), None
        rows = (
            {"label": label, "weight": float(weight)}
            for label, weight in weights.items()
        )
        weights = small_frame(spark, rows, table_schema(label=TEXT, weight=DOUBLE))
    weights_df = stage_to_parquet(
        weights.selectExpr("string(label) AS label", "double(weight) AS weight"),
        "weights",
    )
    checks = "count(*)", "count(DISTINCT IF(weight >= 0, label, NULL))", "max(weight)"
    row_count, valid_count, max_weight = weights_df.selectExpr(*checks).first()
    if valid_count < row_count or max_weight == 0:
        raise InvalidRequestError(
            "give each label one weight, none negative and not all zero"
        )
    class_weights, tail_df = _select_top_weights(weights_df, MAX_DOMAINS, TAIL_DOMAIN)
    return class_weights, (
        F.broadcast(tail_df)
        if tail_df is not None and row_count <= MAX_BROADCAST_LABELS
        else tail_df
    )


def _assign_classes(
    documents: DataFrame, column: str, tail_df: DataFrame | None
) -> DataFrame:
    """Return the texts with their class as `label`. Rows from tail sources keep their original label as `member`."""
    label = F.col(column) if column in documents.columns else F.lit(None)
    texts_df = select_texts(documents, label.cast("string").alias("label"))
    if tail_df is None:
        return texts_df.withColumn("member", F.lit(None).cast("string"))
    joined_df = texts_df.join(
        tail_df.selectExpr("label", "label AS member"), "label", "left"
    )
    return joined_df.withColumn(
        "label", F.when(F.isnull("member"), F.col("label")).otherwise(TAIL_DOMAIN)
    )


def _scale_tail_to_targets(
    memberships: DataFrame, tail_df: DataFrame
) -> tuple[DataFrame, float]:
    """Add a `scale` of at most 1 that brings the tail sources to their target proportions.

    Also return the total weight of the tail sources that have tokens.
    """
    staged_df = stage_to_parquet(memberships, "members")
    sizes_df = (
        staged_df.filter("n_tokens > 0")
        .groupBy("member")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    sources_df = stage_to_parquet(
        sizes_df.join(tail_df.withColumnRenamed("label", "member"), "member"), "tail"
    )
    source_count, max_ratio, total_weight = sources_df.selectExpr(
        "count(*)", "max(weight / tokens)", "sum(weight)"
    ).first()
    scales_df = sources_df.select(
        "member", (F.expr("weight / tokens") / (max_ratio or 1.0)).alias("scale")
    )
    joined_df = staged_df.join(
        F.broadcast(scales_df) if source_count <= MAX_BROADCAST_LABELS else scales_df,
        "member",
        "left",
    )
    return joined_df.fillna({"scale": 1.0}), total_weight or 0.0


def _domain_index(column: str, domains: Sequence[str]) -> Column:
    """Return a label's zero-based index in `domains`, falling back to `OTHER_DOMAIN`; -1 if null or still unmatched."""
    names = list(domains)
    label = F.col(column).cast("string")
    index = (
        F.nullif(F.array_position(F.lit(names).cast("array<string>"), label), F.lit(0))
        - 1
    )
    fallback_index = names.index(OTHER_DOMAIN) if OTHER_DOMAIN in names else -1
    return F.coalesce(
        index, F.when(label.isNotNull(), fallback_index), F.lit(-1)
    ).alias("domain")


def _normalize_weights(weights: Mapping[str, float]) -> list[float]:
    total = sum(weights.values()) or 1
    return [weight / total for weight in weights.values()]


def _double_array_sql(values: Sequence[float]) -> str:
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Split text on whitespace into one row per token, with its position (`place`) and hash `bucket`, null if empty."""
    words_df = df.select(
        "*", F.posexplode_outer(F.split("text", r"[ \t-\r]+")).alias("place", "word")
    )
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words_df.withColumn("bucket", bucket).drop("text", "word")


def _compute_bucket_evidence(examples_df: DataFrame, domain_count: int) -> DataFrame:
    """Compute the per-domain log-likelihood ratios of each word bucket.

    Counts are smoothed towards the overall distribution, so a domain without examples gets zero evidence.
    """
    words_df = _explode_word_buckets(examples_df.select("domain", "text")).filter(
        "word <> ''"
    )
    counts_df = stage_to_parquet(
        words_df.groupBy("bucket", "domain").agg(F.count("*").alias("words")),
        "domain-words",
    )
    totals = dict(counts_df.groupBy("domain").sum("words").collect())
    buckets_df = counts_df.groupBy("bucket").agg(
        F.expr("map_from_entries(collect_list(struct(domain, words))) AS words"),
        F.expr(f"sum(words) / {max(sum(totals.values()), 1)} AS share"),
    )
    sizes_sql = _double_array_sql(
        [totals.get(i, 0) + WORD_BUCKETS for i in range(domain_count)]
    )
    log_ratios_sql = f"transform({sizes_sql}, (size, at) -> ln((coalesce(words[at], 0) / share + {WORD_BUCKETS}) / size))"
    return buckets_df.selectExpr("bucket", f"{log_ratios_sql} AS evidence")


def _aggregate_text_evidence(
    df: DataFrame, buckets_df: DataFrame, domain_count: int
) -> DataFrame:
    """Return each distinct row's occurrence count (`repeats`), `n_tokens` and summed word `evidence` per domain.

    Duplicates are merged only within their input partition, so no task has to restore more rows than it read.
    """
    words_df = _explode_word_buckets(df.withColumn("origin", F.spark_partition_id()))
    words_df = words_df.join(F.broadcast(buckets_df), "bucket", "left")
    sums_sql = ", ".join(
        f"coalesce(sum(evidence[{i}]), 0) / count_if(place = 0)"
        for i in range(domain_count)
    )
    return words_df.groupBy(*df.drop("text").columns, "origin").agg(
        F.expr("int(count_if(place = 0)) AS repeats"),
        F.expr("count(bucket) DIV count_if(place = 0) AS n_tokens"),
        F.expr(f"CAST(array({sums_sql}) AS ARRAY<DOUBLE>) AS evidence"),
    )


def _with_odds(
    evidence_df: DataFrame, prior_sql: str, evidence_words: int | str
) -> DataFrame:
    """Add each domain's `odds` against the most likely one, and their `total`. `prior_sql` may use the index `at`."""
    logits_sql = f"transform(evidence, (own, at) -> ln({prior_sql}) + own / greatest(1, n_tokens / {evidence_words}))"
    # Keep array_max outside the lambda so that it is not recomputed for every domain.
    odds_sql = "zip_with(logits, array_repeat(array_max(logits), size(logits)), (logit, top) -> exp(logit - top))"
    return (
        evidence_df.withColumn("logits", F.expr(logits_sql))
        .withColumn("odds", F.expr(odds_sql))
        .withColumn("total", F.expr("aggregate(odds, 0D, (a, b) -> a + b)"))
    )


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str], column: str = "source"
) -> DomainClassifier:
    """Fit a naive Bayes classifier on the rows labelled with one of the domains.

    Word counts come from 90% of the texts. The held-out 10% select `evidence_words` by log loss, so texts that
    are uninformative about their domain get soft posteriors.
    """
    examples_df = select_texts(
        labelled, text_hash(), _domain_index(column, domains)
    ).filter("domain >= 0")
    is_held_out = F.col("text_hash") % 10 == 0
    buckets_df = _compute_bucket_evidence(
        examples_df.filter(~is_held_out), len(domains)
    )
    evidence_df = _aggregate_text_evidence(
        examples_df.filter(is_held_out), buckets_df, len(domains)
    )
    trials_df = _with_odds(
        evidence_df.withColumn("weight", F.explode(F.lit(list(EVIDENCE_WORDS)))),
        "1",
        "weight",
    )
    losses = dict.fromkeys(EVIDENCE_WORDS, 0.0)
    log_loss = F.expr("avg(ln(total / greatest(odds[domain], 1e-9)))")
    for weight, _, loss in sorted(
        trials_df.groupBy("weight", "domain").agg(log_loss).collect()
    ):
        losses[weight] += loss
    return DomainClassifier(domains, buckets_df, min(losses, key=losses.get))


def compute_domain_posteriors(
    documents: DataFrame,
    classifier: DomainClassifier,
    settings: MixSettings = MixSettings(),
    shares: Sequence[float] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, the word count `n_tokens` and the per-domain `posteriors` for each row.

    Prior mass not assigned to the label is distributed by the target `shares`. Label uncertainty then supplies the
    same fraction of every target, and cannot substitute for the documents of a very small or very large source.
    A domain without a share gets a uniform one, so its texts are still recognized. `extra_columns` are passed through.
    """
    domains = classifier.domains
    has_labels = settings.column in documents.columns
    label_index = (
        _domain_index(settings.column, domains)
        if has_labels
        else F.lit(-1).alias("domain")
    )
    evidence_df = _aggregate_text_evidence(
        select_texts(documents, text_hash(), label_index, *map(F.col, extra_columns)),
        classifier.evidence,
        len(domains),
    )
    prior_weights = [
        share or 1 / len(domains) for share in shares or [0] * len(domains)
    ]
    base_prior_sql = _double_array_sql(
        [(1 - settings.trust) * weight / sum(prior_weights) for weight in prior_weights]
    )
    prior_sql = f"IF(domain < 0 AND n_tokens = 0, 1, IF(at = domain, {settings.trust}D, 0) + {base_prior_sql}[at])"
    posteriors_sql = (
        "zip_with(odds, array_repeat(total, size(odds)), (own, whole) -> own / whole)"
    )
    explode_sql = (
        f"explode_outer(array_repeat({posteriors_sql}, repeats)) AS posteriors"
    )
    odds_df = _with_odds(evidence_df, prior_sql, classifier.evidence_words)
    return odds_df.selectExpr(
        "doc_id", "text_hash", "n_tokens", explode_sql, *extra_columns
    )


def _compute_token_supply(
    rates_df: DataFrame, domain_count: int, max_rate: float
) -> list[list[float]]:
    """Return three lists indexed by domain: expected tokens, tokens of the rows assigned to it by `home`, and the
    additional tokens it could expect if those rows were sampled at their maximum rate.
    """
    shares_df = rates_df.selectExpr("*", "posexplode(posteriors) AS (domain, share)")
    totals_df = shares_df.groupBy("domain").agg(
        F.expr("sum(rate * n_tokens * share)"),
        F.expr("sum(IF(domain = home, rate * n_tokens, 0))"),
        F.expr(
            f"sum(IF(domain = home, ({max_rate}D * scale - rate) * n_tokens * share, 0))"
        ),
    )
    totals = {domain: values for domain, *values in totals_df.collect()}
    return [
        [totals[i][metric] if i in totals else 0.0 for i in range(domain_count)]
        for metric in range(3)
    ]


def fit_sampling_rates(
    memberships: DataFrame,
    shares: Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add the `rate`, from 0 to `max_rate`, that brings each domain's expected tokens closest to its share of the mix.

    Minimizes the sum of (expected - target)^2 / available over the domains. A document's per-token gradient is the
    dot product of its posteriors and the domains' relative errors, and a step size of 1 is always safe. Each step
    is one aggregation and one projection of all rates. Infeasible targets get the least-squares solution.

    Rates are initialized to the solution for a hard assignment of each row to its most likely domain (`home`). The
    mix size is updated with the rates, because downsampling one domain also removes its rows' contribution to others.
    An optional `scale` column multiplies a row's initial rate and updates, preserving proportions within a domain.
    """
    scale = F.col("scale") if "scale" in memberships.columns else F.lit(1.0)
    rates_df = stage_to_parquet(
        memberships.withColumns(
            {"home": F.expr(_ARGMAX_POSTERIOR_SQL), "scale": scale, "rate": scale}
        ),
        "memberships",
    )
    available_tokens, assigned_tokens, _ = _compute_token_supply(
        rates_df, len(shares), settings.max_rate
    )
    if not any(available_tokens):
        return rates_df.withColumn("rate", F.lit(min(1.0, settings.max_rate))).drop(
            "home", "scale"
        )
    (corpus_tokens,) = rates_df.agg(F.sum("n_tokens")).first()

    def compute_mix_size(max_tokens: Sequence[float]) -> float:
        size_limits = [
            tokens / share
            for tokens, share, assigned in zip(max_tokens, shares, assigned_tokens)
            if assigned and share
        ]
        return (
            min([corpus_tokens, *size_limits])
            if settings.total_tokens is None
            else settings.total_tokens
        )

    mix_size = compute_mix_size(
        [settings.max_rate * assigned for assigned in assigned_tokens]
    )
    initial_rates_sql = _double_array_sql(
        [
            share * mix_size / assigned if assigned else mix_size / corpus_tokens
            for share, assigned in zip(shares, assigned_tokens)
        ]
    )
    rates_df = rates_df.withColumn(
        "rate",
        F.expr(f"least({settings.max_rate}D, scale * {initial_rates_sql}[home])"),
    )
    previous_loss = None

    for step in range(1, settings.max_steps + 1):
        expected_tokens, _, headroom = _compute_token_supply(
            rates_df, len(shares), settings.max_rate
        )
        mix_size = compute_mix_size(
            [expected + extra for expected, extra in zip(expected_tokens, headroom)]
        )
        errors = [
            expected - share * mix_size
            for expected, share in zip(expected_tokens, shares)
        ]
        relative_errors = [
            round(error / available, 12) if available else 0.0
            for error, available in zip(errors, available_tokens)
        ]
        loss = sum(
            error * relative_error
            for error, relative_error in zip(errors, relative_errors)
        )
        stalled = (
            previous_loss is not None
            and abs(loss - previous_loss) <= previous_loss * settings.tolerance
        )
        if stalled or all(
            abs(error) <= settings.tolerance * mix_size * (share or 1)
            for error, share in zip(errors, shares)
        ):
            break
        gradient_sql = f"scale * aggregate(zip_with(posteriors, {_double_array_sql(relative_errors)}, (p, e) -> p * e), 0D, (a, b) -> a + b)"
        rates_df = rates_df.withColumn(
            "rate",
            F.expr(f"least({settings.max_rate}D, greatest(0D, rate - {gradient_sql}))"),
        )
        rates_df = (
            rates_df
            if step % _STAGING_INTERVAL
            else stage_to_parquet(rates_df, "rates")
        )
        previous_loss = loss
    return rates_df.drop("home", "scale")


def build_mixing_plan(
    documents: DataFrame,
    weights: Weights,
    labelled: DataFrame | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the `compute_domain_posteriors` columns plus the most likely `domain`, `rate` and `copies` for each row.

    `weights` maps each domain to its target, in any unit. The classifier is trained on `labelled`, which defaults to
    `documents`. `copies` is the rate rounded up or down using a hash of id and text, so it is the same across runs
    and for duplicate rows. An unknown label maps to `OTHER_DOMAIN` if that has a weight. Otherwise, as with a null
    label, the text determines the posteriors; for null or empty text, the label does. Ties go to the first domain
    listed. If there are no domains or no words, every rate is 1. Empty input gives empty output, and other columns
    are ignored.

    `weights` may also be a (label, weight) DataFrame, of which only a bounded number of rows is collected. Beyond
    `MAX_DOMAINS`, the lowest-weight sources share the last posterior, and their rows use their own label as `domain`
    when that class is the most likely.
    """
    examples_df = documents if labelled is None else labelled
    require_columns(examples_df, [settings.column])
    class_weights, tail_df = _resolve_class_weights(documents.sparkSession, weights)
    classifier = fit_domain_classifier(
        _assign_classes(examples_df, settings.column, tail_df),
        list(class_weights),
        "label",
    )
    texts_df = _assign_classes(documents, settings.column, tail_df)
    memberships = compute_domain_posteriors(
        texts_df,
        classifier,
        replace(settings, column="label"),
        _normalize_weights(class_weights),
        ["member"],
    )
    if tail_df is not None:
        memberships, class_weights[TAIL_DOMAIN] = _scale_tail_to_targets(
            memberships, tail_df
        )
    rates_df = fit_sampling_rates(
        memberships, _normalize_weights(class_weights), settings
    )
    predicted_class = F.get(
        F.lit(list(class_weights)).cast("array<string>"), F.expr(_ARGMAX_POSTERIOR_SQL)
    )
    domain = F.coalesce(
        F.when(predicted_class == TAIL_DOMAIN, F.col("member")), predicted_class
    )
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text_hash", F.lit(settings.seed)), 11
    ) / float(1 << 53)
    return rates_df.withColumns(
        {"domain": domain, "copies": F.floor(F.col("rate") + uniform_draw)}
    ).drop("member")


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    labelled: DataFrame | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the mixed corpus, replicating each row with all its columns according to `build_mixing_plan`."""
    plan_df = build_mixing_plan(documents, weights, labelled, settings)
    return repeat_rows(
        documents,
        plan_df.groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies")),
    )
