"""Tests for the page outcome model against held-out labels and as input to host reputation. Pages are synthetic."""

import math

import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import page_outcomes, queries, urls
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    is_native,
    labels,
    get_physical_plan,
    with_clashing_columns,
)


def test_feature_bins_match_expected_values(spark):
    docs = documents(spark, ["a b c a b c a b c | ### NOW!! 12 7 x", None])
    ratios = [count / 16 for count in (1, 2, 1, 1, 2, 4)]
    expected = {0: [int(-2 * math.log2(ratio + 1e-9)) for ratio in ratios], 1: None}
    assert (
        dict(page_outcomes.bin_features(docs, "text", "doc_id").collect()) == expected
    )


def test_model_outperforms_fixed_rule_on_held_out_labels(spark, tables):
    docs = queries.table(spark, tables, "documents")
    model = page_outcomes.fit_outcome_model(
        docs, queries.read_training_labels(spark, tables)
    )
    held_out = docs.join(
        queries.table(spark, tables, "labels").filter(queries.HELD_OUT), "doc_id"
    )
    pages = held_out.selectExpr(
        "string(quality) AS url", "concat('<p>', text, '</p>') AS html"
    )
    model_accuracy, rule_accuracy = (
        outcomes.selectExpr("avg(int(bad = (url = '0')))").first()[0]
        for outcomes in (
            page_outcomes.label_pages(pages, model),
            urls.label_junk(pages),
        )
    )
    assert model_accuracy > max(rule_accuracy, 0.9)


@pytest.mark.parametrize("marks", [[], [1, 1, None], [0, 7]])
def test_fit_returns_none_when_a_label_class_is_missing(spark, marks):
    assert (
        page_outcomes.fit_outcome_model(
            documents(spark, ["a", "b", "c"]), labels(spark, "quality", marks)
        )
        is None
    )


def test_edge_case_pages_get_an_outcome_unless_html_is_null(spark):
    labels_df = labels(spark, "quality", [n % 2 for n in range(len(EDGE_CASE_TEXTS))])
    model = page_outcomes.fit_outcome_model(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "label"), labels_df
    )
    rows = [
        (None, html)
        for html in (
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            TextGenerator(1).prose(300_000),
        )
    ]
    pages = with_clashing_columns(
        create_small_df(spark, rows, "url string, html string"),
        "shown",
        "steps",
        "kept",
        "bad",
    )
    outcomes = page_outcomes.label_pages(pages, model)
    assert is_native(outcomes) and "Exchange" not in get_physical_plan(outcomes)
    assert [row.bad is None for row in outcomes.collect()] == [
        html is None for _, html in rows
    ]
    assert page_outcomes.label_pages(pages.limit(0), model).collect() == []


def test_quality_labels_determine_blocked_hosts(spark, tmp_path):
    """The fixed rule does not detect repeated phrases, which these labels mark as low quality."""
    generator = TextGenerator(2)

    def generate_text(is_repetitive: bool) -> str:
        return generator.prose(8) * 12 if is_repetitive else generator.prose(96)

    def get_blocked_host_counts() -> list:
        verdicts_df = queries.filter_urls(spark, str(tmp_path))
        return verdicts_df.filter("verdict = 'block'").groupBy("host").count().collect()

    hosts = [f"h{n % 12}.github.io" for n in range(360)] + ["farm.github.io"] * 40
    rows = [
        (n, f"http://{host}/", generate_text(n % 10 > 0 if n >= 360 else n % 23 == 0))
        for n, host in enumerate(hosts)
    ]
    create_small_df(spark, rows, queries.SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert get_blocked_host_counts() == []
    documents(spark, [generate_text(n % 4 == 0) for n in range(200)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels(spark, "quality", [int(n % 4 > 0) for n in range(200)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert get_blocked_host_counts() == [("farm.github.io", 40)]
