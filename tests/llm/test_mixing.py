"""Tests for domain posteriors and fitting sampling rates to target shares. Sources and vocabularies are synthetic."""

import re

import numpy as np
import pytest

from soletra.errors import InvalidRequestError
from soletra.llm import mixing, queries
from soletra.llm.mixing import MixSettings
from soletra.sources import dataset
from tests.helpers import (
    collect_by_key,
    explain_plan,
    collect_rows,
    collect_sorted_values,
)
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

SYLLABLES_BY_SOURCE = {
    "web": ["ba", "ko", "li"],
    "books": ["the", "ing", "er"],
    "code": ["x1", "_f", "if"],
}
SOURCE_WEIGHTS = {"web": 2, "books": 2, "code": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a corpus skewed to one source. The last 20 documents are unlabelled; the final one is half books, half code."""
    sources = (["web"] * 7 + ["books"] * 2 + ["code"]) * 60
    texts = [
        generate_text(40 + i % 47, i, SYLLABLES_BY_SOURCE[source])
        for i, source in enumerate(sources)
    ]
    rows = zip(range(600), texts, sources[:581] + [None] * 19)
    return create_documents_df(spark, [*rows, (600, "the x1", None)])


def expected_tokens(plan_rows):
    return sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in plan_rows
    )


def create_indistinguishable_sources(spark, sizes):
    """Create a DataFrame with the given number of documents per source, all with identical text."""
    sources = [f"site{i}" for i, size in enumerate(sizes) for _ in range(size)]
    return create_documents_df(
        spark, [(doc_id, "ba ko li", source) for doc_id, source in enumerate(sources)]
    )


def mean_rates_by_source(plan_df, sizes):
    rates = [rate for _, rate in collect_sorted_values(plan_df, "doc_id", "rate")]
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), rates) / sizes


def test_plan_classifies_unlabelled_documents_and_meets_targets(corpus):
    plan_df = mixing.build_mixing_plan(
        corpus, SOURCE_WEIGHTS, settings=MixSettings(trust=0)
    )
    plan_by_id = collect_by_key(plan_df, "doc_id")
    assert [plan_by_id[doc_id]["domain"] for doc_id in range(590, 600)] == [
        "web"
    ] * 7 + ["books"] * 2 + ["code"]
    assert min(plan_by_id[600]["posteriors"][1:]) > 0.15 and sum(
        plan_by_id[600]["posteriors"]
    ) == pytest.approx(1)
    total_tokens = sum(row["n_tokens"] for row in plan_by_id.values())
    assert expected_tokens(plan_by_id.values()) / total_tokens == pytest.approx(
        [0.4, 0.4, 0.2], abs=1e-3
    )
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in plan_by_id.values())
    assert not re.search("Python|Arrow", explain_plan(plan_df))


def test_mix_meets_target_shares_without_upsampling(corpus):
    mixed_rows = collect_rows(
        mixing.mix_documents(corpus, SOURCE_WEIGHTS, settings=MixSettings(max_rate=1))
    )
    token_counts = np.array(
        [
            sum(
                len(split_words(row["text"]))
                for row in mixed_rows
                if row["source"] == source
            )
            for source in SOURCE_WEIGHTS
        ]
    )
    assert token_counts / token_counts.sum() == pytest.approx([0.4, 0.4, 0.2], abs=0.05)
    assert len({row["doc_id"] for row in mixed_rows}) == len(mixed_rows) > 250


def test_max_domains_pools_long_tail_and_preserves_its_weight(spark):
    rows = [
        (i, generate_text(30, i, SYLLABLES_BY_SOURCE["code"]), f"site{i}")
        for i in range(mixing.MAX_DOMAINS + 50)
    ]
    rows += [
        (-i, generate_text(30, i, SYLLABLES_BY_SOURCE["web"]), "web")
        for i in range(1, 200)
    ]
    documents_df = create_documents_df(spark, rows)
    tail_weight = sum(len(text) ** 0.5 for _, text, source in rows if source != "web")
    web_weight = sum(len(text) for _, text, source in rows if source == "web") ** 0.5
    weights = mixing.collect_tempered_weights(documents_df)
    pooled_weights = mixing.collect_tempered_weights(documents_df, max_domains=2)
    assert weights.keys() == {source for *_, source in rows} and sum(
        weights.values()
    ) == pytest.approx(web_weight + tail_weight)
    assert pooled_weights == pytest.approx(
        {"web": web_weight, mixing.OTHER_DOMAIN: tail_weight}
    )

    plan_rows = collect_rows(mixing.build_mixing_plan(documents_df, pooled_weights))
    assert len(plan_rows) == len(rows) and all(
        (row["domain"] == "web") == (row["doc_id"] < 0) for row in plan_rows
    )
    planned_tokens = expected_tokens(plan_rows)
    assert planned_tokens[0] / planned_tokens.sum() == pytest.approx(
        web_weight / (web_weight + tail_weight), abs=1e-3
    )


@pytest.mark.parametrize(
    ("sizes", "max_rate"),
    [([200] * 20 + [1], 4), ([200] * 20 + [1], 1), ([900] + [1] * 450, 1)],
)
def test_tiny_and_dominant_sources_are_not_dropped(spark, sizes, max_rate):
    documents_df = create_indistinguishable_sources(spark, sizes)
    plan_df = mixing.build_mixing_plan(
        documents_df,
        mixing.collect_tempered_weights(documents_df),
        settings=MixSettings(max_rate=max_rate),
    )
    rates = mean_rates_by_source(plan_df, sizes)
    assert rates.min() > 0 and rates / rates[-1] == pytest.approx(
        np.power(sizes, -0.5), rel=0.01
    )


def test_each_long_tail_source_meets_its_target_share(spark, folder):
    sizes = [9] * (mixing.MAX_DOMAINS + 20) + [4] * 40 + [1] * 80
    create_indistinguishable_sources(spark, sizes).write.parquet(
        dataset.path(folder, "documents")
    )
    plan_df = queries.source_mix(spark, folder)
    planned_sizes = mean_rates_by_source(plan_df, sizes) * sizes
    target_weights = np.sqrt(sizes)
    assert planned_sizes / planned_sizes.sum() == pytest.approx(
        target_weights / target_weights.sum(), rel=0.01
    )
    assert plan_df.select("domain").distinct().count() == len(sizes)


@pytest.mark.parametrize(
    ("sizes", "rates"), [([50], [1]), ([50, 50], [1, 1]), ([100, 25], [0.5, 1])]
)
def test_downsamples_only_as_much_as_weights_require(spark, sizes, rates):
    documents_df = create_indistinguishable_sources(spark, sizes)
    plan_df = mixing.build_mixing_plan(
        documents_df,
        mixing.collect_tempered_weights(documents_df),
        settings=MixSettings(max_rate=1),
    )
    assert mean_rates_by_source(plan_df, sizes) == pytest.approx(rates)


def test_infeasible_targets_yield_least_squares_rates(spark):
    posteriors = np.array([[0.9, 0.1], [0.4, 0.6]])
    tokens = np.array([100, 50])
    targets = np.array([10, 90])
    posteriors_df = spark.sql(
        "VALUES (100, array(0.9D, 0.1D)), (50, array(0.4D, 0.6D)) AS t(n_tokens, posteriors)"
    )
    fitted_df = mixing.fit_sampling_rates(
        posteriors_df, [0.1, 0.9], MixSettings(total_tokens=100, tolerance=1e-5)
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 4, 401)] * 2), axis=-1).reshape(-1, 2)
    losses = (
        ((grid * tokens) @ posteriors - targets) ** 2 / (tokens @ posteriors)
    ).sum(axis=1)
    rates = [rate for _, rate in collect_sorted_values(fitted_df, "n_tokens", "rate")][
        ::-1
    ]
    assert rates == pytest.approx(grid[losses.argmin()], abs=0.03) and rates[0] == 0


def test_plan_handles_edge_cases(corpus, odd_documents):
    plan_rows = collect_rows(
        mixing.build_mixing_plan(odd_documents, SOURCE_WEIGHTS | {"absent": 0}, corpus)
    )
    expected_counts = sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text in edge_case_rows()
    )
    assert (
        sort_rows((row["doc_id"], row["n_tokens"]) for row in plan_rows)
        == expected_counts
    )
    assert all(
        0 <= row["rate"] <= 4 and sum(row["posteriors"]) == pytest.approx(1)
        for row in plan_rows
    )
    assert {
        (row["domain"], *row["posteriors"]) for row in plan_rows if not row["n_tokens"]
    } == {("web", *[0.25] * 4)}


def test_counts_every_duplicate_row_across_partitions(spark, corpus):
    duplicates_df = spark.range(0, 300, 1, 4).selectExpr(
        "bigint(NULL)", "'the ing er'", "'books'"
    )
    plan_rows = collect_rows(
        mixing.build_mixing_plan(corpus.union(duplicates_df), SOURCE_WEIGHTS, corpus)
    )
    duplicates = [row for row in plan_rows if row["doc_id"] is None]
    assert len(duplicates) == 300 and {
        (row["n_tokens"], row["copies"]) for row in duplicates
    } == {(3, duplicates[0]["copies"])}
    planned_tokens = expected_tokens(plan_rows)
    assert planned_tokens / planned_tokens.sum() == pytest.approx(
        [0.4, 0.4, 0.2], abs=1e-3
    )


def test_mix_is_noop_without_sources_and_rejects_negative_weights(
    odd_documents, no_documents
):
    for df in (odd_documents, no_documents):
        assert collect_sorted_values(
            mixing.mix_documents(df, mixing.collect_tempered_weights(df)), "*"
        ) == collect_sorted_values(df, "*")
    with pytest.raises(InvalidRequestError):
        mixing.build_mixing_plan(no_documents, {"web": -1})


def test_source_mix_meets_target_shares_on_stored_documents(spark, data_dir):
    plan_by_id = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")
    bytes_by_source = {}
    tokens_by_source = {}
    for doc_id, text, source in read_stored_rows(
        data_dir, "documents", "doc_id", "text", "source"
    ):
        bytes_by_source[source] = bytes_by_source.get(source, 0) + len(
            (text or "").encode()
        )
        tokens_by_source[source] = tokens_by_source.get(source, 0) + plan_by_id[doc_id][
            "rate"
        ] * len(split_words(text))
    target_weights = np.sqrt(list(bytes_by_source.values()))
    planned_tokens = np.array(list(tokens_by_source.values()))
    assert planned_tokens / planned_tokens.sum() == pytest.approx(
        target_weights / target_weights.sum(), rel=0.03
    )
