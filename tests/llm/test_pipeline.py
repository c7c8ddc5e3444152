"""End-to-end pipeline tests on a corpus with injected test cases and on an empty corpus."""

import shutil
from collections import Counter
from pathlib import Path

import corpus_pipeline
from gaugewatch.frames import create_small_df
from gaugewatch.llm import __main__ as command_line
from gaugewatch.llm.queries import SCHEMAS
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    junk,
    with_clashing_columns,
)


def write_tables(spark, directory: Path, docs, label_rows) -> str:
    docs.write.parquet(str(directory / "documents.parquet"))
    create_small_df(spark, label_rows, SCHEMAS["labels"]).write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    generator = TextGenerator(23)
    clean = [generator.prose(200) for _ in range(240)]
    toxic = [generator.edited(generator.prose(200), 5, INSULTS) for _ in range(80)]
    low_quality = [*(junk(generator, n) for n in range(60)), *EDGE_CASE_TEXTS]
    duplicates = [*clean[:5], *(generator.edited(clean[9], 1) for _ in range(5))]
    texts = [*clean, *toxic, *low_quality, *duplicates]
    docs = with_clashing_columns(
        documents(spark, texts, [["a", "b", None][n % 3] for n in range(len(texts))]),
        "kept",
        "size",
    )
    label_rows = [
        (n, int(text not in low_quality), int(text in toxic))
        for n, text in enumerate(texts)
        if n % 4 and n < 380
    ]
    input_dir = write_tables(
        spark, tmp_path, docs.union(docs.filter("doc_id = 20")), label_rows
    )
    chunks = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))
    stages = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").glob("[0-9]*"))[:-1]
    ]
    assert [stage.columns for stage in stages] == [docs.columns] * 4
    non_toxic, high_quality, deduplicated, mixed = (
        Counter(row.doc_id for row in stage.collect()) for stage in stages
    )
    assert set(non_toxic) == {n for n, text in enumerate(texts) if text not in toxic}
    assert set(high_quality) == {n for n in non_toxic if texts[n] not in low_quality}
    assert deduplicated == Counter(range(len(clean)))
    assert set(mixed) <= set(deduplicated)
    assert (max(mixed.values()), mixed.total()) == (2, 360)
    assert (
        Counter(chunk.doc_id for chunk in chunks.filter("start = 0").collect()) == mixed
    )
    expected = sorted(chunks.collect())
    checkpoint_files = set((tmp_path / "out").glob("[1-4]*/*"))
    shutil.rmtree(tmp_path / "out" / "5-packing")
    assert (
        sorted(corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect())
        == expected
    )
    assert set((tmp_path / "out").glob("[1-4]*/*")) == checkpoint_files


def test_multi_megabyte_text_passes_all_stages_without_truncation(spark, tmp_path):
    docs = documents(spark, [TextGenerator(24).prose(400_000)])
    chunks = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [])).drop(
        "ids", "sequence_id", "offset"
    )
    total, expected = (
        chunks.distinct().selectExpr("sum(length)", "max(doc_tokens)").first()
    )
    assert total == expected > 400_000


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )


def test_cli_runs_single_operator(spark, tmp_path, path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        [
            "count_document_tokens",
            write_tables(spark, tmp_path, documents(spark, ["a b"]), []),
            path,
        ]
    )
    assert spark.read.parquet(path).collect() == [(0, 3, 2, False)]
