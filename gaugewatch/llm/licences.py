"""Licence detection using only DataFrame operations: TF-IDF cosine similarity to templates, then directory inheritance.

A notice can appear anywhere in a file, so every line and paragraph is a candidate header. Licence files are only
matched as a whole: against the full texts (see ``licence_files``), falling back to matching as a single notice. Term
weights are ``sqrt(tf) * idf``, with IDF computed across licences. Out-of-vocabulary terms get the highest weight, which
keeps the similarity of ordinary prose to every template low.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    double,
    ident,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.llm.licence_files import (
    TERM_PATTERN,
    match_full_texts,
    normalise_text,
    strip_boilerplate,
)
from gaugewatch.llm.licence_templates import (
    FULL_TEXTS,
    QUALIFIERS,
    RESERVED,
    TEMPLATES,
    UNKNOWN,
    Template,
)
from gaugewatch.operators.joins import (
    BROADCAST_BYTES,
    null_safe_join,
    broadcast_or_salted_join,
)

THRESHOLD = 0.7

# One or two terms can match a short template by accident: "mit" is also German for "with".
MIN_SHARED_TERMS = 3

LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|copyright|unlicense)([-_][^/.]*)?(\.(txt|md|rst))?$"
)
FINDING_COLUMNS = ("licence", "similarity", "inherited_from")

_IS_LICENCE_FILE = f"path RLIKE {text(LICENCE_FILE_PATTERN)}"
_NEGATION_PATTERN = r"(?:\bnot|n't|\bnever|\bno longer)\s+(?:be\s+)?(?:licensed|released|distributed|available|covered)\b"

# A paragraph ends at a line containing only whitespace or comment markers.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;%!-]*+\n"


class TemplateIndex(NamedTuple):
    """Inverted index of template unit vectors. A passage must contain one of ``key_terms`` to reach the threshold."""

    idf: dict[str, float]
    unseen_idf: float
    postings: list[dict[str, object]]
    key_terms: set[str]


def index_templates(templates: Sequence[Template], threshold: float) -> TemplateIndex:
    term_counts = [
        Counter(
            regex.findall(TERM_PATTERN, t.text.lower().replace("licence", "license"))
        )
        for t in templates
    ]
    n_licences = len({template.licence for template in templates})
    doc_freq = Counter(
        term
        for term, _ in {
            (term, t.licence)
            for t, terms in zip(templates, term_counts)
            for term in terms
        }
    )
    idf = {
        term: 1 + math.log((1 + n_licences) / (1 + n))
        for term, n in sorted(doc_freq.items())
    }
    postings, key_terms = [], set()
    for template_id, (template, terms) in enumerate(zip(templates, term_counts)):
        squared_norm = sum(n * idf[term] ** 2 for term, n in terms.items())
        remaining = 1.0
        required_terms = sorted(
            term for term in terms if term in QUALIFIERS or term[0] in "123456789"
        )
        metadata = {
            "template": template_id,
            "licence": template.licence,
            "marks": required_terms,
        }
        for term in sorted(terms, key=lambda term: (-idf[term], -len(term), term)):
            contribution = terms[term] * idf[term] ** 2 / squared_norm
            postings.append(
                {"term": term, "weight": idf[term] * contribution**0.5} | metadata
            )
            if remaining >= threshold**2 - 1e-9:
                key_terms.add(term)
            remaining -= contribution
    return TemplateIndex(idf, 1 + math.log(1 + n_licences), postings, key_terms)


def _create_postings_df(spark: SparkSession, index: TemplateIndex) -> DataFrame:
    schema = "array<struct<term string, template int, licence string, marks array<string>, weight double>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(index.postings)), schema))
    )


def _find_candidate_passages(
    files: DataFrame, index: TemplateIndex, threshold: float
) -> DataFrame:
    """Return ``path, known, n_unknown`` for the distinct passages that pass two exact bounds on cosine similarity."""
    paragraphs = (
        f"filter(split(plain, {text(_PARAGRAPH_END_PATTERN)}), p -> contains(p, '\\n'))"
    )
    parts = f"if({_IS_LICENCE_FILE}, array({strip_boilerplate('plain')}), concat(split(plain, '\\n'), {paragraphs}))"
    passages = files.select(
        "path", *named_columns(plain=normalise_text("text"))
    ).selectExpr("path", f"explode({parts}) AS passage")
    tokenised = with_columns_no_pushdown(
        passages, {"terms": f"regexp_extract_all(passage, {text(TERM_PATTERN)}, 0)"}
    )
    known_terms = with_columns_no_pushdown(
        tokenised,
        {
            "known": f"filter(terms, term -> term IN ({', '.join(map(text, index.idf))}))"
        },
    )
    # Out-of-vocabulary terms have the highest weight, so the squared cosine is at most the fraction of known terms.
    has_enough_known = f"size(known) >= greatest({double(threshold**2)} * size(terms), {MIN_SHARED_TERMS})"
    has_key_term = f"exists(known, term -> term IN ({', '.join(map(text, sorted(index.key_terms)))}))"
    bag_of_words = named_columns(
        known="sort_array(known)", n_unknown="size(terms) - size(known)"
    )
    candidates = known_terms.filter(
        f"if({has_enough_known} AND {has_key_term}, passage NOT RLIKE {text(_NEGATION_PATTERN)}, false)"
    )
    return candidates.select("path", *bag_of_words).distinct()


def match_licences(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``path, licence, similarity`` for files with a passage that matches a template.

    A match needs a cosine similarity of at least ``threshold``, all of the template's version numbers and exactly the
    same ``QUALIFIERS``. Each passage gets its most similar match; passages that negate a licence are ignored. Within a
    file, a licence grant ranks above a reservation of rights, then passages rank by shared term count times similarity.
    Ties go to the identifier that sorts last.
    """
    index = index_templates(templates, threshold)
    squared_idf = f"map({', '.join(f'{text(term)}, {double(idf**2)}' for term, idf in index.idf.items())})"
    unknown_weight = f"n_unknown * {double(index.unseen_idf**2)}"
    norm = f"sqrt(aggregate(known, {unknown_weight}, (total, term) -> total + {squared_idf}[term]))"
    entry = struct(term="t", x="sqrt(size(filter(known, k -> k = t))) / norm")
    passages = _find_candidate_passages(files, index, threshold)
    n_qualifiers = f"size(array_intersect(known, {array(map(text, QUALIFIERS))}))"
    features = with_columns_no_pushdown(
        passages,
        {
            "passage": "xxhash64(known, n_unknown)",
            "norm": norm,
            "qualified": n_qualifiers,
        },
    )
    entries = f"inline(transform(array_distinct(known), t -> {entry}))"
    passage_terms = features.selectExpr("path", "passage", "qualified", entries)
    shared_terms = passage_terms.join(
        broadcast(_create_postings_df(files.sparkSession, index)), "term"
    )
    required_terms_match = f"""count_if(array_contains(marks, term)) = max(size(marks))
                 AND count_if(term IN ({", ".join(map(text, QUALIFIERS))})) = max(qualified)"""
    similarities = shared_terms.groupBy("path", "passage", "template", "licence").agg(
        *named_columns(
            similarity="least(round(sum(x * weight), 9), 1D)",
            n_shared="count(*)",
            agrees=required_terms_match,
        )
    )
    matches = similarities.filter(
        f"agrees AND similarity >= {double(threshold)} AND n_shared >= {MIN_SHARED_TERMS}"
    )
    best_per_passage = matches.groupBy("path", "passage").agg(
        *named_columns(best="max(struct(similarity, n_shared, licence))")
    )
    rank = struct(
        grants=f"best.licence != {text(RESERVED)}",
        terms="best.n_shared * best.similarity",
        best="best",
    )
    best_per_file = best_per_passage.groupBy("path").agg(
        *named_columns(best=f"max({rank}).best")
    )
    return best_per_file.select("path", "best.licence", "best.similarity")


def _find_direct_licences(
    files: DataFrame,
    templates: Sequence[Template],
    threshold: float,
    full_texts: Sequence[Template],
) -> DataFrame:
    """Return each file's full-text match, falling back to its notice. A licence file with neither is ``UNKNOWN``."""
    licence_files = files.filter(_IS_LICENCE_FILE)
    fallback = licence_files.select(
        "path", *named_columns(licence=text(UNKNOWN), similarity="double(NULL)")
    )
    matches_by_priority = (
        match_full_texts(licence_files, full_texts),
        match_licences(files, templates, threshold),
        fallback,
    )
    ranked = reduce(
        DataFrame.unionByName,
        (
            df.withColumn("rank", lit(rank))
            for rank, df in enumerate(matches_by_priority)
        ),
    )
    return ranked.groupBy("path").agg(
        *named_columns(
            licence="min_by(licence, rank)", similarity="min_by(similarity, rank)"
        )
    )


def _directory(path: str) -> str:
    """Return a SQL expression for the path up to and including its last slash."""
    return f"left({path}, length({path}) - length(substring_index({path}, '/', -1)))"


def _find_inherited_licences(
    directories: DataFrame, matches: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """For each directory, return the match for the nearest licence file in it or one of its ancestors."""
    finding = struct(similarity="similarity", licence="licence", path="path")
    by_directory = matches.filter(_IS_LICENCE_FILE).groupBy(
        *named_columns(ancestor=_directory("path"))
    )
    depths = "sequence(0, size(split(directory, '/')) - 1)"
    ancestor_paths = f"transform({depths}, depth -> if(depth = 0, '', concat(substring_index(directory, '/', depth), '/')))"
    ancestors = directories.selectExpr(
        "directory", f"posexplode({ancestor_paths}) AS (depth, ancestor)"
    )
    joined = broadcast_or_salted_join(
        ancestors,
        by_directory.agg(*named_columns(above=f"max({finding})")),
        "ancestor",
        "directory",
        broadcast_bytes,
    )
    return (
        joined.filter("above IS NOT NULL")
        .groupBy("directory")
        .agg(*named_columns(above="max_by(above, depth)"))
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    broadcast_bytes: int = BROADCAST_BYTES,
    full_texts: Sequence[Template] = FULL_TEXTS,
) -> DataFrame:
    """Detect each file's licence from its own notice, or else the nearest licence file in or above its directory.

    ``files`` needs a slash-separated ``path`` and ``text``. The result has one row per input row, keeps every column
    except ``text``, and adds or replaces ``licence``, ``similarity`` and ``inherited_from`` (the licence file's path;
    null for a file's own notice). All three are null if nothing matches or the path is null. Null or empty text has
    no notice, and rows with the same path get the same result. An unrecognised licence file is ``UNKNOWN`` with a null
    similarity, and is inherited like any other licence. If a directory has several licence files, the most similar
    match is used. Only licence file texts are shuffled. Empty input returns no rows.
    """
    matches = materialise(
        _find_direct_licences(
            files.filter("path IS NOT NULL"), templates, threshold, full_texts
        )
    )
    passthrough_columns = ", ".join(
        ident(name)
        for name in files.columns
        if name.lower() not in ("text", *FINDING_COLUMNS)
    )
    rows = files.select(
        "path",
        *named_columns(
            directory=_directory("path"), file=f"struct({passthrough_columns})"
        ),
    )
    inherited = _find_inherited_licences(
        rows.select("directory").distinct(), matches, broadcast_bytes
    )
    joined = null_safe_join(
        broadcast_or_salted_join(rows, inherited, "directory", "path", broadcast_bytes),
        matches,
        ["path"],
        "left",
    )
    findings = {
        "licence": "coalesce(licence, above.licence)",
        "similarity": "coalesce(similarity, above.similarity)",
        "inherited_from": "if(licence IS NULL, above.path, NULL)",
    }
    return with_columns(joined, findings).select("file.*", *FINDING_COLUMNS)
