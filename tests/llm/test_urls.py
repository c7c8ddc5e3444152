"""Test URL rules against their specification, and host reputation against simulated hosts with known bad-page rates."""

import numpy as np
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import queries, urls
from tests.llm.corpus import TextGenerator, is_native, with_clashing_columns

OUTCOMES_SCHEMA = "url string, bad boolean"

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.org/es/1", "", "", None),
    ("://", "", "", None),
    (
        "HTTP://WWW.Example.ORG/es/Á?x=/y#z",
        "www.example.org",
        "/es/Á",
        "example.org/es/",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org?to=http://a.com/de/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("x://É.com/de/\nmore", "É.com", "/de/\nmore", "com/de/"),
    ("http://com/fr/#", "com", "/fr/", "com/fr/"),
    ("http://telecom/de/" + "x" * 100_000, "telecom", "/de/" + "x" * 100_000, None),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages = with_clashing_columns(
        create_small_df(spark, [case[:1] for case in CASES * 2], "url string"),
        "host",
        "site",
        "fit",
    )
    classified_df = urls.classify_urls(
        pages, create_small_df(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    expected = [(*case, verdicts.get(case[3], "allow"), "extra") for case in CASES * 2]
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "site"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert is_native(classified_df)
    assert (
        urls.classify_urls(
            pages.limit(0), create_small_df(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )


def make_page_rows(host: str, n_pages: int, n_bad: int) -> list[tuple[str, bool]]:
    return [(f"https://{host}/{page}", page < n_bad) for page in range(n_pages)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_domain_reputation_propagates_to_hosts(spark, broadcast_bytes):
    outcomes = [
        page
        for d in range(20)
        for h in "abc"
        for page in make_page_rows(f"{h}.site{d}.com", 20, 1 + (d + ord(h)) % 3)
    ]
    outcomes += [
        page for h in range(6) for page in make_page_rows(f"h{h}.farm.co.uk", 500, 480)
    ]
    outcomes += [
        page for d in range(4) for page in make_page_rows(f"shop{d}.co.uk", 10, 1)
    ]
    outcomes += [
        *make_page_rows("unlucky.site1.com", 1, 1),
        *make_page_rows("10.0.0.1", 60, 58),
        ("https://a.site1.com/", None),
    ]
    expected = {
        "http://a.site1.com/new": "allow",
        "http://unlucky.site1.com/": "allow",
        "http://user@NEW.farm.co.uk.:8080/": "block",
        "http://h1.farm.co.uk/": "block",
        "http://h1.farm.co.uk/about/": "allow",
        "http://other.co.uk/": "allow",
        "http://10.0.0.1/": "block",
        "http://11.0.0.1/": "allow",
        "http://unknown.net/": "allow",
    }
    pages = create_small_df(spark, zip(expected), "url string")
    rules = [urls.UrlRule("allow", "farm.co.uk", "/about/")]
    classified_df = urls.classify_urls(
        pages,
        create_small_df(spark, outcomes, OUTCOMES_SCHEMA),
        rules,
        broadcast_bytes=broadcast_bytes,
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_shrinkage_outperforms_raw_rates_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(19)
    domain_means = rng.beta(2, 6, 60)
    rates = {
        f"h{h}.d{d}.com": rng.beta(12 * mean, 12 * (1 - mean))
        for d, mean in enumerate(domain_means)
        for h in range(15)
    }
    page_counts = zip(rates, rng.integers(2, 20, len(rates)))
    outcomes = [
        page
        for host, n in page_counts
        for page in make_page_rows(host, n, rng.binomial(n, rates[host]))
    ]
    labelled_df = create_small_df(
        spark, [(url, bool(bad)) for url, bad in outcomes], OUTCOMES_SCHEMA
    )
    actual = urls.compute_host_reputation(labelled_df, labelled_df).toPandas()
    true_rates = actual.site.map(rates)
    assert ((actual.bad_share - true_rates) ** 2).mean() < 0.5 * (
        (actual.k / actual.n - true_rates) ** 2
    ).mean()
    assert 0.9 < (actual.bad_share_low <= true_rates).mean() < 0.99
    strength = urls.estimate_prior_strength(
        urls._aggregate_site_outcomes(labelled_df, labelled_df, urls.SUFFIXES),
        "site",
        "domain",
    )
    assert strength == pytest.approx(12, rel=0.35)


def test_junk_label_is_based_on_visible_text(spark):
    prose = TextGenerator(20).prose(80)
    pages = [
        (
            "good",
            f"<style>{'# ' * 99}</style><p>{prose}</p>&amp;&amp;{'<!-- ! -->' * 50}",
            False,
        ),
        ("thin", f"<script>{prose}</script>two words", True),
        ("unclosed", f"<script>{prose}{'<' * 100_000}", True),
        ("menu", prose.replace(" ", " | "), True),
        ("missing", None, None),
    ]
    labelled_df = urls.label_junk(
        create_small_df(spark, [page[:2] for page in pages], "url string, html string")
    )
    assert dict(labelled_df.collect()) == {url: bad for url, _, bad in pages}


def test_every_realistic_page_gets_one_verdict(spark, tables):
    classified_pdf = queries.filter_urls(spark, tables).toPandas()
    assert sorted(classified_pdf.page_id) == sorted(
        row.page_id for row in queries.table(spark, tables, "pages").collect()
    )
    assert set(classified_pdf.verdict) == {"allow", "block"}


def test_filter_urls_blocks_junk_host_with_no_matching_rule(spark, tmp_path):
    prose = TextGenerator(21).prose(80)
    pages = [
        (f"http://h{n % 12}.site{n % 4}.github.io/{n}", prose if n % 23 else "thin")
        for n in range(360)
    ]
    pages += [
        (f"http://farm.github.io/{n}", "thin" if n % 10 else prose) for n in range(40)
    ]
    pages += [("http://neighbour.github.io/", prose)]
    rows = [(n, *page) for n, page in enumerate(pages)]
    create_small_df(spark, rows, queries.SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    blocked_df = queries.filter_urls(spark, str(tmp_path)).where("verdict = 'block'")
    assert blocked_df.groupBy("host", "rule").count().collect() == [
        ("farm.github.io", None, 40)
    ]


def test_suffix_rules_support_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "rules.dat").write_text(
        "// A made-up list.\n\njp\n*.kobe.jp\n!city.kobe.jp\nco.jp and a remark\n"
    )
    domains = {
        "a.b.shop.kobe.jp": "b.shop.kobe.jp",
        "a.city.kobe.jp": "city.kobe.jp",
        "a.b.co.jp": "b.co.jp",
        "a.b.jp": "b.jp",
        "a.b.unlisted": "b.unlisted",
    }
    outcomes_df = create_small_df(
        spark, [(f"http://{host}/", None) for host in domains], OUTCOMES_SCHEMA
    )
    sites = urls._aggregate_site_outcomes(
        outcomes_df,
        outcomes_df,
        urls.read_suffix_rules(spark, str(tmp_path / "rules.dat")),
    )
    assert dict(sites.select("site", "domain").collect()) == domains


def test_posteriors_match_reference_tree_traversal(spark):
    counts = {
        "a.x.com": (9, 1),
        "b.x.com": (4, 3),
        "a.y.com": (30, 2),
        "a.z.net": (7, 7),
        "b.z.net": (0, 0),
    }
    strength, z = 6.0, urls.CONFIDENCE_Z

    def aggregate_counts(node: str) -> np.ndarray:
        if node in counts:
            return np.array(counts[node], float)
        depth = node.count(".") + 2 if node else 1
        return sum(
            map(
                compute_effective_counts,
                {
                    ".".join(host.split(".")[-depth:])
                    for host in counts
                    if host.endswith(node)
                },
            )
        )

    def compute_effective_counts(node: str) -> np.ndarray:
        return (
            aggregate_counts(node)
            * (strength + 1)
            / (aggregate_counts(node)[0] + strength)
        )

    def compute_posterior(host: str) -> tuple[float, float]:
        mean, weight, parent = 0.1, 2.0, ""
        for child in (".".join(host.split(".")[-depth:]) for depth in (1, 2, 3)):
            n, k = aggregate_counts(parent) - compute_effective_counts(child)
            mean = (weight * mean + k) / (weight + n)
            weight = weight + n
            parent = child
            weight = strength * weight / (strength + weight + 1)
        mean = (weight * mean + counts[host][1]) / (weight + counts[host][0])
        weight = weight + counts[host][0]
        return mean, min(
            np.roots([weight + z * z, -2 * weight * mean - z * z, weight * mean * mean])
        )

    rows = [
        page for host, (n, k) in counts.items() for page in make_page_rows(host, n, k)
    ] + [("http://b.z.net/", None)]
    labelled_df = create_small_df(spark, rows, OUTCOMES_SCHEMA)
    actual = urls.compute_host_reputation(
        labelled_df, labelled_df, strength_range=(strength, strength)
    ).collect()
    assert {row.site: row[-2:] for row in actual} == {
        host: pytest.approx(compute_posterior(host)) for host in counts
    }
