"""Queries that run the corpus operators with production settings over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.sql import named_columns
from gaugewatch.llm import (
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    substrings,
    token_counts,
    toxicity,
    urls,
)
from gaugewatch.llm.conversation_repair import repair_conversations
from gaugewatch.llm.expressions import normalise_whitespace
from gaugewatch.llm.page_outcomes import fit_outcome_model, label_pages
from gaugewatch.llm.prefix_trie import build_trie, with_texts
from gaugewatch.llm.spans import tokenizer_path
from gaugewatch.llm.spotsigs import find_signature_components, with_signatures
from gaugewatch.session import new_scratch_path
from gaugewatch.sources import folders

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
WEIGHT_CYCLE = (3, 1, 2)
N_SHARDS = 16

# Hold out 20% of the documents from training so that their scores can be used to evaluate the classifier.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

URL_RULES = (
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").filter(f"NOT {HELD_OUT}")


def _predict_page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Label pages with a model trained on the folder's reviewed documents, or a fixed rule if none can be trained."""
    pages = table(spark, folder, "pages")
    has_reviews = all(
        folders.exists(spark, f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = has_reviews and fit_outcome_model(
        table(spark, folder, "documents"), read_training_labels(spark, folder)
    )
    return label_pages(pages, model) if model else urls.label_junk(pages)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to its host's reputation."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, _predict_page_outcomes(spark, folder), URL_RULES
    ).drop("url")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, using a classifier trained without the held-out labels."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id",
        *named_columns(held_out=HELD_OUT, score="toxicity", predicted="int(is_toxic)"),
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality"
    )


def class_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.duplicate_classes(
        near_duplicates.find_near_duplicates(table(spark, folder, "documents"))
    )


def class_by_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose prose has nearly identical SpotSigs signatures."""
    return find_signature_components(with_signatures(table(spark, folder, "documents")))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and the remaining text's checksum."""
    deduped = substrings.remove_repeated_passages(table(spark, folder, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_columns(kept_sha256=f"sha2({normalise_whitespace('text')}, 256)"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(
        table(spark, folder, "documents"), tokenizer_path(PACKING_VOCABULARY)
    )
    checksums = chunks.select(
        "doc_id",
        "start",
        "length",
        *named_columns(ids_crc32="crc32(ids)"),
        "doc_tokens",
        "group",
    )
    return packing.pack_chunks(checksums)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    sized = table(spark, folder, "documents").selectExpr(
        "*", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    counted = token_counts.count_tokens(sized, tokenizer_path(COUNTING_VOCABULARY))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *named_columns(over_limit=f"n_tokens > {TOKEN_LIMIT}"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document with cyclic source weights 3, 1, 2, for 1.5 epochs (at most 2 per source)."""
    docs = table(spark, folder, "documents")
    return mixing.describe_mix(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    )


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size; ``slot`` is the zero-based position within the shard."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        "text",
        *named_columns(
            size=sharding.RECORD_BYTES_EXPR,
            text_crc32="crc32(binary(coalesce(text, '')))",
        ),
    )
    sharded = sharding.shard_documents(
        docs, new_scratch_path(spark, "slot-map"), N_SHARDS
    )
    placement_cols = named_columns(
        law="'bytes'", shard="shard", slot="position", grown_shard="int(NULL)"
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", *placement_cols, "virtual_slot"
    )


def repair_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Repair conversations with the minimum-cost edits that make user and assistant turns alternate."""
    return repair_conversations(table(spark, folder, "conversations")).turns


def trie_of_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Build a conversation trie that stores each shared prefix once and reports the savings."""
    turns = table(spark, folder, "conversations")
    return with_texts(build_trie(turns), turns)
