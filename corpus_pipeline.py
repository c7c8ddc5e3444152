"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage takes the session, the
previous stage's output and that directory. All stages except the last preserve their input columns, including any
extra ones. See each operator's docstring for how it handles nulls, duplicates and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.llm import mixing, near_duplicates, packing, quality, toxicity
from gaugewatch.llm.queries import PACKING_VOCABULARY, WEIGHT_CYCLE, table
from gaugewatch.llm.spans import tokenizer_path
from gaugewatch.session import build_session, new_scratch_path
from gaugewatch.sources import folders

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 << 20)


def _load_training_data(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the documents and labels for classifier training, independent of any upstream filtering."""
    return table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on the labelled data. Null and empty texts score the bias term."""
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(*_load_training_data(spark, sf_dir))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by a tree model fit on the labelled data."""
    _limit_arrow_batch_size(spark)
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(*_load_training_data(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, with the null source ordered last. Upsampled rows keep their id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences."""
    _limit_arrow_batch_size(spark)
    return packing.pack(docs, tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes Parquet to a new directory under ``output_dir`` (by default in shared scratch storage), and the
    next stage reads it back, so losing an executor recomputes at most part of one stage. Rerunning with the same
    ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}-{name}"
        if not folders.exists(spark, path):
            folders.write_atomic(spark, path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the result of each stage; give it again to resume"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
