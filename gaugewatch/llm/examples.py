"""Labelled examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import ident, named_columns
from gaugewatch.llm.expressions import TEXT

MAX_EXAMPLES = 30_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Return materialised ``text, label`` rows for a seeded sample of at most ``max_examples`` labelled documents.

    Null IDs and labels other than 0 or 1 are skipped. The sampled IDs are broadcast to avoid shuffling the corpus.
    Identical texts are deduplicated and take the majority label (1 on a tie), so that a heavily duplicated document
    cannot dominate training.
    """
    valid_labels = labels.select(
        "doc_id", *named_columns(label=f"try_cast({ident(label_col)} AS int)")
    ).filter("label IN (0, 1)")
    sample = valid_labels.orderBy(
        expr(f"xxhash64({int(seed)}L, doc_id)"), "label"
    ).limit(max_examples)
    texts = docs.select("doc_id", *named_columns(text=TEXT)).join(
        broadcast(sample), "doc_id"
    )
    return materialise(
        texts.groupBy("text").agg(*named_columns(label="int(avg(label) >= 0.5)"))
    )
