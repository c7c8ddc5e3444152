"""Test token counting and sequence packing against the tokenizers library applied to unsplit texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from gaugewatch.frames import create_small_df
from gaugewatch.llm import packing, queries, spans, token_counts
from gaugewatch.llm.arrays import rebatch_by_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_physical_plan,
    with_clashing_columns,
)

COUNTING, PACKING = map(
    spans.tokenizer_path, (queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY)
)
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (COUNTING, PACKING)}
FRAGMENTS = [*" \n\t\r.,!#'sA7é́  　日<", "'ll", "word", "<|endoftext|>"]

# Large enough to need multiple slices, including one text that exceeds the slice size.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(TextGenerator(1).prose(n) for n in (5, 300, 2000, 190_000)),
    *EDGE_CASE_TEXTS,
]


def encode_text(text: str | None, path: str) -> list[int]:
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_tokens_do_not_cross_span_boundaries(texts):
    distinct_spans, (span_slice,) = spans.extract_spans(
        pa.array(["skipped", *texts])[1:]
    )
    for text, start, end in zip(texts, span_slice.bounds, span_slice.bounds[1:]):
        text_spans = distinct_spans.take(span_slice.codes[start:end]).to_pylist()
        assert "".join(text_spans) == text
        for path in TOKENIZERS:
            assert [
                token for span in text_spans for token in encode_text(span, path)
            ] == encode_text(text, path)


@pytest.mark.parametrize("path", TOKENIZERS)
def test_token_counts_match_tokenizers_library(spark, path):
    docs = with_clashing_columns(documents(spark, TEXTS), "n_tokens")
    counts_df = token_counts.count_tokens(docs.union(docs.filter("doc_id = 6")), path)
    expected = [(n, len(encode_text(text, path))) for n, text in enumerate(TEXTS)]
    assert sorted(counts_df.select("doc_id", "n_tokens").collect()) == sorted(
        [*expected, expected[6]]
    )
    assert counts_df.columns == docs.columns


def test_rebatching_preserves_rows_and_order():
    batches = [
        pa.record_batch({"text": [f"{n} {'x' * 400_000}"] * n}) for n in (1, 2, 9, 1, 1)
    ]
    rebatched = list(rebatch_by_bytes(batches, 2 << 20))
    assert pa.concat_batches(rebatched) == pa.concat_batches(batches)
    assert [len(batch) for batch in rebatched] == [6, 6, 2]


def test_vocabulary_entry_unreachable_by_bpe_merges_is_not_a_single_token():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    single_token_strings = token_counts.find_single_token_strings(tokenizer)
    assert single_token_strings == set(vocabulary) - {"abc"}
    assert (
        token_counts.make_span_counter(tokenizer, single_token_strings)("abc bc") == 3
    )


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "s": 2, "s ": 3}, [("s", " ")])).save(
        str(tmp_path / "wide.json")
    )
    with pytest.raises(ValueError, match="across"):
        spans.load_tokenizer(str(tmp_path / "wide.json"))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    counts_df = token_counts.count_tokens(
        spark.sql("SELECT string(X'61FF20C3') AS text"), COUNTING
    )
    assert counts_df.select("n_tokens").first() == (len(encode_text("a� �", COUNTING)),)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("count", [0, 1, 2, 5, 400])
def test_first_fit_matches_linear_scan(count):
    sizes, bin_loads, expected = (
        random.Random(count).choices(range(1, 101), k=count),
        [],
        [],
    )
    for size in sizes:
        bin_index = next(
            (n for n, used in enumerate(bin_loads) if used + size <= 100),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert packing.first_fit(sizes, 100) == expected


def assert_contiguous_packing(chunks, capacity: int) -> float:
    """Assert that each sequence is contiguous and within capacity, and return the mean fill ratio."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths.total() / len(sequence_lengths) / capacity


@pytest.mark.parametrize("path", TOKENIZERS)
def test_packed_chunks_reconstruct_every_document(spark, path):
    docs = with_clashing_columns(documents(spark, TEXTS), "group", "ids", "length")
    chunks = packing.pack(docs, path, sequence_length=64, group_bytes=200_000).collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, 4 * chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {
        n: [*encode_text(text, path), 1] for n, text in enumerate(TEXTS)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 3
    assert_contiguous_packing(chunks, 64)


def test_packing_duplicates_and_null_ids_is_independent_of_partitioning(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "d e f"),
        (None, "g h i"),
        (2, "j k l"),
        (3, None),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    single_partition_df, multi_partition_df = (
        packing.pack(docs.repartition(n), PACKING, sequence_length=9) for n in (1, 5)
    )
    assert sorted(single_partition_df.collect(), key=str) == sorted(
        multi_partition_df.collect(), key=str
    )
    sequences = (
        packing.to_sequences(single_partition_df, 9, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.n_tokens, row.offsets) for row in sequences] == [
        (9, [0, 4, 8]),
        (8, [0, 4]),
        (4, [0]),
    ]
    expected = [*encode_text("j k l", PACKING), 1, *encode_text("d e f", PACKING), 1, 7]
    assert np.frombuffer(sequences[1].ids, "<u4").tolist() == expected


@pytest.mark.parametrize(
    "hot",
    [[(0, TextGenerator(2).prose(100_000))], [(0, TextGenerator(2).prose(20))] * 5000],
)
def test_large_or_heavily_duplicated_document_does_not_skew_groups(spark, hot):
    generator = TextGenerator(3)
    rows = [*hot, *((n, generator.prose(50)) for n in range(1, 1000))]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    chunks, multi_partition_chunks = (
        packing.pack(docs.repartition(n), PACKING, 128, group_bytes=100_000).collect()
        for n in (1, 5)
    )
    assert sorted(chunks) == sorted(multi_partition_chunks)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        doc_id for doc_id, _ in rows
    )
    group_sizes = Counter()
    for chunk in chunks:
        group_sizes[chunk.sequence_id >> 32] += chunk.length
    assert group_sizes.total() == sum(
        n * (len(encode_text(text, PACKING)) + 1)
        for (_, text), n in Counter(rows).items()
    )
    assert (
        max(group_sizes.values())
        < 2 * group_sizes.total() / len(group_sizes)
        < group_sizes.total() / 4
    )
    assert_contiguous_packing(chunks, 128)


@pytest.mark.parametrize("lengths", [[9, 9], [9, 5, 9, 4, 4, 3, 1], [2]])
def test_pack_chunks_applies_first_fit_decreasing_to_length_only_input(spark, lengths):
    chunks = create_small_df(
        spark, [(0, length) for length in lengths], "group bigint, length bigint"
    )
    descending_lengths = sorted(lengths, reverse=True)
    expected = [
        (length, *placement)
        for length, placement in zip(
            descending_lengths, packing.first_fit(descending_lengths, 9)
        )
    ]
    assert sorted(packing.pack_chunks(chunks, 9).collect()) == sorted(expected)
    with pytest.raises(PythonException, match="does not fit"):
        packing.pack_chunks(chunks, 1).collect()


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(documents(spark, []), PACKING).collect() == []
    assert token_counts.count_tokens(documents(spark, []), COUNTING).collect() == []


def test_counting_and_packing_queries_on_realistic_documents(spark, tables):
    doc_columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    texts = dict(zip(doc_columns["doc_id"], doc_columns["text"]))
    for row in queries.count_document_tokens(spark, tables).collect():
        n_tokens = len(encode_text(texts[row.doc_id], COUNTING))
        assert row[1:] == (len(texts[row.doc_id].encode()), n_tokens, n_tokens > 512)
    tokens_by_doc = {
        doc_id: np.array([*encode_text(text, PACKING), 1], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.pack_documents(spark, tables).collect()
    assert all(
        zlib.crc32(tokens_by_doc[c.doc_id][c.start : c.start + c.length].tobytes())
        == c.ids_crc32
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    assert assert_contiguous_packing(chunks, 2048) > 0.99
