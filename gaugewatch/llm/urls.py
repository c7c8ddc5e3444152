"""URL filtering using only DataFrame operations: explicit rules first, then host reputation.

A host's bad-page rate has a beta prior centred on its registered domain, the domain's on its suffix, and
the suffix's on all pages. The prior strength at each level is estimated from the labelled pages
(empirical Bayes). A host is blocked only when the lower bound of its posterior exceeds the threshold, so a few
bad pages are not enough to block it, while an unseen host inherits its domain's reputation.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import (
    with_columns_no_pushdown,
    double,
    ident,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.llm.expressions import word_count
from gaugewatch.operators.joins import (
    BROADCAST_BYTES,
    broadcast_or_salted_join,
    with_group_totals,
)

MAX_BAD_RATE = 0.3

# The normal quantile of a one-sided 95% bound.
CONFIDENCE_Z = 1.645

# Default rules in Public Suffix List format; ``read_suffix_rules`` loads the full list. These cover common second-level
# domains under country codes, countries where every second-level domain is a suffix, and shared hosting providers.
_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
_COUNTRIES = (
    "ar",
    "au",
    "br",
    "cn",
    "id",
    "il",
    "in",
    "jp",
    "kr",
    "mx",
    "nz",
    "sg",
    "tr",
    "tw",
    "uk",
    "za",
)
SUFFIXES = (
    *(f"{level}.{country}" for country in _COUNTRIES for level in _SECOND_LEVELS),
    *("*.ck", "!www.ck", "*.jm", "*.np", "*.pg"),
    *(
        "blogspot.com",
        "github.io",
        "gitlab.io",
        "herokuapp.com",
        "netlify.app",
        "pages.dev",
        "wordpress.com",
    ),
)

# Default bounds on prior strength, as a pseudo-count of pages, and the fallback for a level with too few labels.
STRENGTH_RANGE = (2.0, 500.0)
DEFAULT_STRENGTH = 20.0

# Even without a range, estimates of zero or infinity are clamped for numerical stability.
_WIDEST_RANGE = (1e-6, 1e12)

_LEVELS = ("site", "domain", "suffix", "web")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_share", "bad_share_low")

Range = tuple[float, float] | None


class UrlRule(NamedTuple):
    """Allows or blocks a host and its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _url_part_expr(group_index: int) -> str:
    return f"regexp_extract(coalesce(url, ''), {text(_URL_PATTERN)}, {group_index})"


_HOST_EXPR = f"translate({_url_part_expr(1)}, {text(_UPPER)}, {text(_UPPER.lower())})"


def _site_expr(host: str) -> str:
    """Build SQL that strips the user info, port and trailing dot from a host."""
    return (
        f"regexp_replace(substring_index({host}, '@', -1), {text(r'\.?(:\d*)?\z')}, '')"
    )


def visible_text_expr(html: str) -> str:
    """Build SQL that extracts visible text by replacing each HTML tag, script, style and entity with a space."""
    return f"regexp_replace({html}, {text(_MARKUP_PATTERN)}, ' ')"


def label_junk(
    pages: DataFrame, min_words: int = 50, max_symbols_per_word: float = 0.1
) -> DataFrame:
    """Return heuristic ``url, bad`` labels for crawls without manual reviews.

    A page is bad if its visible text has too few words or too many symbols such as ``|``. Null HTML gets no label.
    """
    visible = with_columns_no_pushdown(
        pages.select("url", "html"), {"shown": visible_text_expr("html")}, ["html"]
    )
    counts = {"words": word_count("shown"), "marks": "regexp_count(shown, '[#*$%&|!]')"}
    is_bad = (
        f"words < {int(min_words)} OR marks > {double(max_symbols_per_word)} * words"
    )
    return with_columns_no_pushdown(visible, counts, ["shown"]).select(
        "url", *named_columns(bad=is_bad)
    )


def read_suffix_rules(spark: SparkSession, path: str) -> list[str]:
    """Read the rules from a copy of the Public Suffix List (about ten thousand entries)."""
    rules = spark.read.text(path).selectExpr(
        r"lower(regexp_extract(value, r'^[^\s/]*', 0))"
    )
    return [rule for (rule,) in rules.collect() if rule]


def _suffix_label_count_expr(rules: Sequence[str]) -> str:
    """Build SQL that counts the suffix labels of ``site``: by an exception rule, else the longest match, else one."""
    groups: dict[tuple[bool, int, int], list[str]] = defaultdict(list)
    for rule in rules:
        is_exception = rule.startswith("!")
        suffix = rule.lstrip("!*.")
        groups[
            is_exception, rule.count(".") + 1 - is_exception, suffix.count(".") + 1
        ].append(suffix)
    branches = "".join(
        f"WHEN substring_index(site, '.', -{n_compared}) IN ({', '.join(map(text, suffixes))}) THEN {n_labels} "
        for (_, n_labels, n_compared), suffixes in sorted(groups.items(), reverse=True)
    )
    # An IP address is its own domain and suffix.
    return f"CASE WHEN site RLIKE {text(r'^[\d.]+$|^\[')} THEN 0 {branches}ELSE 1 END"


def _aggregate_site_outcomes(
    urls: DataFrame, outcomes: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Return each site with its ancestor levels, labelled page count ``n`` and bad page count ``k``."""
    pages = urls.selectExpr("url", "boolean(NULL) AS bad").union(
        outcomes.selectExpr("url", "boolean(bad)")
    )
    sites = pages.groupBy(*named_columns(site=_site_expr(_HOST_EXPR))).agg(
        *named_columns(n="count(bad)", k="count_if(bad)")
    )
    domain, suffix = (
        f"if(labels = 0, site, substring_index(site, '.', -labels - {n_extra}))"
        for n_extra in (1, 0)
    )
    ancestors = named_columns(domain=domain, suffix=suffix, web="''")
    return with_columns(sites, {"labels": _suffix_label_count_expr(suffixes)}).select(
        "site", "n", "k", *ancestors
    )


def estimate_prior_strength(
    sites: DataFrame, child: str, parent: str, bounds: Range = STRENGTH_RANGE
) -> float:
    """Estimate the strength of the parent's prior as a pseudo-count: ``1 / rho - 1``, clamped to any ``bounds``.

    ``rho`` is the intraclass correlation of outcomes within a child, by the method of moments (one-way ANOVA).
    """
    children = (
        sites.filter("n > 0")
        .groupBy(*named_columns(child=child, parent=parent))
        .agg(*named_columns(n="sum(n)", k="sum(k)"))
    )
    sums = named_columns(
        size="count(*)",
        n="sum(n)",
        k="sum(k)",
        n2="sum(pow(n, 2))",
        k2="sum(pow(k, 2) / n)",
    )
    moments = named_columns(
        between="sum(k2 - pow(k, 2) / n)",
        within="sum(k - k2)",
        df_between="sum(size - 1)",
        df_within="sum(n - size)",
        pages="sum(n - n2 / n)",
    )
    anova = children.groupBy("parent").agg(*sums).agg(*moments).first()
    if not anova.df_between or not anova.df_within:
        return DEFAULT_STRENGTH
    ms_between = anova.between / anova.df_between
    ms_within = anova.within / anova.df_within
    lower, upper = bounds or _WIDEST_RANGE
    if ms_between <= ms_within:
        return upper
    return min(
        max(
            anova.pages / anova.df_between * ms_within / (ms_between - ms_within), lower
        ),
        upper,
    )


def _update_beta_prior(levels: DataFrame, n: str, k: str) -> DataFrame:
    """Update the beta distribution's ``mean`` and ``strength`` with ``n`` more pages, ``k`` of them bad."""
    posterior = {
        "mean": "(strength * mean + _k) / (strength + _n)",
        "strength": "strength + _n",
    }
    return with_columns(
        with_columns_no_pushdown(levels, {"_n": n, "_k": k}), posterior
    ).drop("_n", "_k")


def compute_host_reputation(
    urls: DataFrame,
    outcomes: DataFrame,
    suffixes: Sequence[str] = SUFFIXES,
    z: float = CONFIDENCE_Z,
    strength_range: Range = STRENGTH_RANGE,
) -> DataFrame:
    """Return ``site, n, k, bad_share, bad_share_low`` for each host in ``urls`` or ``outcomes`` (``url, bad``).

    Null outcomes are unlabelled, and duplicates count each time. ``strength_range`` clamps the estimated prior
    strength, which stabilises it when labels are sparse; None uses the raw estimate.

    The upward pass caps a child's contribution to its parent at the prior strength, so one huge host cannot
    dominate a suffix. The downward pass updates the prior with each level's evidence minus that of the level below,
    to avoid double counting. The lower bound is the Wilson bound for the mean and strength of the beta posterior.
    """
    sites = materialise(_aggregate_site_outcomes(urls, outcomes, suffixes))
    strengths = {
        pair[0]: double(estimate_prior_strength(sites, *pair, strength_range))
        for pair in pairwise(_LEVELS)
    }
    levels = with_columns(
        sites, {f"{prefix}_{x}": x for prefix in ("site", "share") for x in "nk"}
    )
    for child, parent in pairwise(_LEVELS):
        # ``share`` is the site's contribution to the evidence propagated from child to parent.
        discount = f"({strengths[child]} + 1) / ({child}_n + {strengths[child]})"
        levels = with_columns(
            levels,
            {f"{child}_discount": discount}
            | {f"share_{x}": f"share_{x} * {discount}" for x in "nk"},
        )
        totals = {f"{parent}_{x}": ("sum", f"share_{x}") for x in "nk"}
        levels = materialise(with_group_totals(levels, parent, "site", **totals))
    # Start from a weak prior with a low bad-page rate, which is also the fallback when there are no labels.
    levels = with_columns(levels, {"mean": "0.1D", "strength": "2D"})
    for parent, child in pairwise(reversed(_LEVELS)):
        n, k = (
            f"greatest({parent}_{x} - {child}_{x} * {child}_discount, 0D)" for x in "nk"
        )
        # Combine the child's variance around its parent with the uncertainty in the parent's own estimate.
        child_strength = (
            f"{strengths[child]} * strength / ({strengths[child]} + strength + 1)"
        )
        levels = with_columns(
            _update_beta_prior(levels, n, k), {"strength": child_strength}
        )
    levels = _update_beta_prior(levels, "n", "k")
    z2_n = f"({double(z * z)} / strength)"
    lower = f"(mean + {z2_n} / 2 - sqrt({z2_n} * mean * (1 - mean) + {z2_n} * {z2_n} / 4)) / (1 + {z2_n})"
    return levels.select(
        "site",
        "n",
        "k",
        *named_columns(bad_share="mean", bad_share_low=f"greatest({lower}, 0D)"),
    )


def _longest_rule_expr(rules: Sequence[UrlRule]) -> str:
    if invalid_rules := [
        rule for rule in rules if rule.verdict not in ("allow", "block")
    ]:
        raise ValueError(f"a rule must allow or block: {invalid_rules[0]}")
    ordered = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    branches = "".join(
        f"WHEN endswith(concat('.', host), {text('.' + rule.host.lower())}) AND startswith(path, {text(rule.path)}) "
        f"THEN {struct(rule=text(rule.host + rule.path), verdict=text(rule.verdict))} "
        for rule in ordered
    )
    return f"CASE WHEN false THEN NULL {branches}ELSE {struct(rule='string(NULL)', verdict='string(NULL)')} END"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    suffixes: Sequence[str] = SUFFIXES,
    broadcast_bytes: int = BROADCAST_BYTES,
    strength_range: Range = STRENGTH_RANGE,
) -> DataFrame:
    """Add or replace ``host, path, rule, verdict, bad_share, bad_share_low`` for each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path
    follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``; such pages count as one host.
    The longest matching rule applies, and ties go to the blocking rule. If none matches, the verdict is ``block`` when
    the host's lower bound exceeds ``max_bad_rate``, and ``allow`` otherwise or when there are no labels at all.
    Duplicate rows and other columns are preserved. Empty input returns no rows.
    """
    passthrough = ", ".join(
        ident(name) for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    )
    parsed = pages.select(
        "url",
        *named_columns(
            page=f"struct({passthrough})", host=_HOST_EXPR, path=_url_part_expr(2)
        ),
    )
    with_rules = with_columns(
        parsed, {"site": _site_expr("host"), "fit": _longest_rule_expr(rules)}
    )
    reputation = compute_host_reputation(
        pages, outcomes, suffixes, strength_range=strength_range
    )
    joined = broadcast_or_salted_join(
        with_rules, reputation, "site", "url", broadcast_bytes
    )
    verdict = f"coalesce(fit.verdict, if(bad_share_low > {double(max_bad_rate)}, 'block', 'allow'))"
    return with_columns(joined, {"rule": "fit.rule", "verdict": verdict}).select(
        "page.*", *_OUTPUT_COLUMNS
    )
