"""Token counting with a fast path for pre-tokens that encode to a single token.

A pre-token in the vocabulary can still encode to several tokens, depending on the merge order. The
vocabulary strings that do encode to a single token are therefore precomputed. These pre-tokens count
as 1 without any merging, and only the rest go through the BPE model.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer

from gaugewatch.llm.arrays import lengths_to_offsets, rebatch_by_bytes
from gaugewatch.llm.expressions import TEXT
from gaugewatch.llm.spans import BATCH_BYTES, load_tokenizer, extract_spans


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        string for string in vocabulary if len(tokenizer.model.tokenize(string)) == 1
    )


def make_span_counter(
    tokenizer: Tokenizer, single_token_strings: frozenset[str]
) -> Callable[[str], int]:
    """Return a function that counts a span's tokens, skipping BPE for pre-tokens in ``single_token_strings``."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_added_token = re.compile(
        "|".join(map(re.escape, added_tokens)) or "(?!)"
    ).search
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize

    def count_span_tokens(span: str) -> int:
        normalised = normalise(span)
        if has_added_token(span) or has_added_token(normalised):
            return len(tokenizer.encode(span, add_special_tokens=False))
        return sum(
            1 if pre_token in single_token_strings else len(tokenize(pre_token))
            for pre_token, _ in pre_tokenize(normalised)
        )

    return count_span_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of ids ``tokenizers`` produces for the full text, excluding BOS and EOS tokens.

    A special token appearing in the text counts as one token. Null and empty texts count as 0. Every row is counted,
    including duplicates. Other columns are preserved and an existing ``n_tokens`` is replaced. There is no shuffle.
    The tokenizer file is read only on the driver and the vocabulary is broadcast. Empty input returns no rows.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, find_single_token_strings(tokenizer))
    )

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_span_tokens = make_span_counter(*tokenizer_broadcast.value)
        for batch in rebatch_by_bytes(
            (pa.record_batch({"text": texts}) for texts in batches), BATCH_BYTES
        ):
            distinct_spans, chunks = extract_spans(batch["text"])
            counts = np.fromiter(
                map(count_span_tokens, distinct_spans.to_numpy(zero_copy_only=False)),
                np.int64,
                len(distinct_spans),
            )
            for chunk in chunks:
                yield pa.array(
                    np.diff(lengths_to_offsets(counts[chunk.codes])[chunk.bounds])
                )

    return docs.withColumn("n_tokens", n_tokens(expr(TEXT)))
