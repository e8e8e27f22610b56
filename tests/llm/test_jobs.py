from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from portledger.llm import stages
from portledger.workspace import materialize
from tests.llm.samples import (
    documents,
    edge_case_rows,
    make_paragraphs,
    make_words,
    split_words,
)
from tests.llm.test_token_files import token_checksum, encode_text
from tests.support import make_arrow_table, collect_rows, sort_rows

BENCHMARK_ITEM = "Which made-up river runs through the made-up town of Quarn?"
LAST_STAGE = len(corpus_pipeline.STAGES) - 1


def write_data_dir(
    directory, docs: list[tuple], benchmark_item: str = BENCHMARK_ITEM
) -> str:
    tables = {
        "documents": make_arrow_table(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [(doc_id, text, "en", source, len(text)) for doc_id, text, source in docs],
        ),
        "labels": make_arrow_table("doc_id bigint, quality int, toxic int", []),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, benchmark_item)]
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def collect_stage_results(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:LAST_STAGE])
    return results


def test_token_files_reflect_every_pipeline_stage(spark, tmp_path):
    clean_rows = [(n, make_paragraphs(n, 8), "ab"[n % 2]) for n in range(40)]
    rejected_rows = [
        (100, " | ".join(make_words(1, 50)), "a"),
        (101, clean_rows[3][1] + " Slightly longer.", "a"),
        (102, f"{make_paragraphs(102, 8)}\n{BENCHMARK_ITEM}", "b"),
    ]
    data_dir = write_data_dir(tmp_path, clean_rows + rejected_rows)
    *filtered_dfs, mixed_df, tokens_df = collect_stage_results(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )

    ids_by_stage = [
        sorted(doc_id for (doc_id,) in collect_rows(result, "doc_id"))
        for result in filtered_dfs
    ]
    assert ids_by_stage == [[*range(40), 101, 102], [*range(40), 102], [*range(40)]]
    rows = collect_rows(mixed_df, "doc_id", "text", "source", "n_chars")
    assert Counter(
        source for _, text, source, _ in rows for _ in split_words(text)
    ) == {"a": 8000, "b": 4000}
    assert all(
        text in clean_rows[doc_id][1] and length == len(text)
        for doc_id, text, _, length in rows
    )
    expected = sort_rows(
        (doc_id, token_checksum([*encode_text(text), 2])) for doc_id, text, *_ in rows
    )
    assert sort_rows(collect_rows(tokens_df, "doc_id", "ids_crc32")) == expected
    assert sorted(
        collect_rows(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))
    ) == sorted(collect_rows(tokens_df))
    assert list(tmp_path.glob("out/*.tokens"))


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    data_dir = write_data_dir(tmp_path, [])
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("mixing") > 6
    assert counts == {
        "quality": 6,
        "near_duplicates": 8,
        "decontamination": 10,
        "token_files": 10,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).isEmpty()


def test_short_benchmark_item_warns_and_drops_no_rows(spark, tmp_path):
    with pytest.warns(UserWarning, match="1 benchmark items are too short"):
        clean_df = stages.drop_benchmark_leaks(
            spark, documents(spark, [(1, "A text")]), write_data_dir(tmp_path, [], "A")
        )
    assert clean_df.count() == 1


def test_stage_output_is_deleted_after_next_stage_is_written(spark, tmp_path):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs, data_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    assert (
        stages.run_stages(
            spark, write_data_dir(tmp_path, [(1, "text", "a")]), [spy_stage] * 4
        ).count()
        == 1
    )
    assert exists_by_stage[-1] == [True, False, False, True]
