"""Identify whole licence files by their TF-IDF cosine similarity to full licence texts.

Related licences share most of their vocabulary and mention each other by name. Terms are therefore word trigrams with
binary term frequency, and the best match must beat the runner-up by a margin.
"""

import math
from collections import Counter
from collections.abc import Sequence

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gaugewatch.frames import create_small_df
from gaugewatch.functions.sql import (
    with_columns_no_pushdown,
    double,
    named_columns,
    text,
)
from gaugewatch.llm.licence_templates import FULL_TEXTS, Template

THRESHOLD = 0.8
MARGIN = 0.01

TERM_PATTERN = r"\p{L}+|\p{N}+(?:\.[1-9])?"

# Text that varies between copies of a licence: copyright lines and list numbering.
_BOILERPLATE_PATTERN = r"(?m)^\W*copyright *(?:\(c\)|©|\d).*$|^[ \t]*\d+[.)](?= )"

# Require a template's opening terms (its title and version) so that a related licence with no template does not match.
_OPENING_TERMS = 5

_POSTING_SCHEMA = "term string, licence string, product double, opening_share double"


def normalise_text(expr: str) -> str:
    """Return an expression that lowercases the text and replaces "licence" with "license"."""
    return f"replace(lower({expr}), 'licence', 'license')"


def strip_boilerplate(normalised_expr: str) -> str:
    return f"regexp_replace({normalised_expr}, {text(_BOILERPLATE_PATTERN)}, '')"


def _distinct_trigrams(licence_text: str) -> list[str]:
    words = regex.findall(
        TERM_PATTERN,
        regex.sub(
            _BOILERPLATE_PATTERN, "", licence_text.lower().replace("licence", "license")
        ),
    )
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:], words[2:]))))


def _build_postings(templates: Sequence[Template], unseen_idf: float) -> list[tuple]:
    """Build postings with each term's contribution to a file's dot product with each template's unit vector.

    Rows with a null licence hold a known term's contribution to the file's squared norm, minus that of an unseen term.
    """
    template_terms = [_distinct_trigrams(template.text) for template in templates]
    doc_freqs = Counter(term for terms in template_terms for term in terms)
    squared_idfs = {
        term: (unseen_idf - math.log(1 + doc_freq)) ** 2
        for term, doc_freq in doc_freqs.items()
    }
    rows = [
        (term, None, squared_idf - unseen_idf**2, 0.0)
        for term, squared_idf in squared_idfs.items()
    ]
    for template, terms in zip(templates, template_terms):
        title_terms = _distinct_trigrams(template.text.strip().partition("\n\n")[0])
        norm, n_opening = math.sqrt(sum(map(squared_idfs.get, terms))), min(
            max(len(title_terms), 1), _OPENING_TERMS
        )
        rows += (
            (
                term,
                template.licence,
                squared_idfs[term] / norm,
                (i < n_opening) / n_opening,
            )
            for i, term in enumerate(terms)
        )
    return rows


def match_full_texts(
    files: DataFrame,
    templates: Sequence[Template] = FULL_TEXTS,
    threshold: float = THRESHOLD,
    margin: float = MARGIN,
) -> DataFrame:
    """Return ``path, licence, similarity`` for files whose whole text matches one of ``templates`` (one per licence).

    A file does not match if it is null or empty, adds long custom clauses, combines several licences or is ambiguous
    between two. Rows with the same path are scored independently, and the best match is kept.
    """
    unseen_idf = 1 + math.log(1 + len(templates))
    words = f"regexp_extract_all({strip_boilerplate(normalise_text('text'))}, {text(TERM_PATTERN)}, 0)"
    trigrams = "transform(slice(words, 3, size(words)), (word, i) -> concat_ws(' ', words[i], words[i + 1], word))"
    tokenised = with_columns_no_pushdown(
        files.select("path", "text").distinct(),
        {"version": "xxhash64(text)", "words": words},
    )
    file_terms = with_columns_no_pushdown(
        tokenised, {"terms": f"array_distinct({trigrams})"}
    )
    exploded_terms = file_terms.selectExpr(
        "path", "version", "size(terms) AS n_terms", "explode(terms) AS term"
    )
    postings = create_small_df(
        files.sparkSession, _build_postings(templates, unseen_idf), _POSTING_SCHEMA
    )
    dot_products = (
        exploded_terms.join(broadcast(postings), "term")
        .groupBy("path", "version", "n_terms", "licence")
        .agg(*named_columns(product="sum(product)", opens="sum(opening_share) > 0.999"))
    )
    ranked = dot_products.groupBy("path", "version", "n_terms").agg(
        *named_columns(
            norm=f"sqrt(n_terms * {double(unseen_idf**2)} + sum(product) FILTER (WHERE licence IS NULL))",
            best="sort_array(collect_list(struct(product, licence, opens)) FILTER (WHERE licence IS NOT NULL), false)",
        )
    )
    scored = ranked.selectExpr(
        "path",
        "best[0].licence AS licence",
        "least(round(best[0].product / norm, 9), 1D) AS similarity",
        f"best[0].opens AND best[0].product - coalesce(get(best, 1).product, 0) >= {double(margin)} * norm AS is_clear",
    )
    matches_by_path = scored.filter(
        f"similarity >= {double(threshold)} AND is_clear"
    ).groupBy("path")
    return matches_by_path.agg(
        *named_columns(
            licence="max(struct(similarity, licence)).licence",
            similarity="max(similarity)",
        )
    )
