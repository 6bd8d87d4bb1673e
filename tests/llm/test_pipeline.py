import re

import pytest

import corpus_pipeline
from edgemate import llm
from edgemate.plans import files
from tests.llm.corpus import (
    make_documents,
    make_paragraphs,
    make_prose,
    collect_sorted_rows,
)

ITEM = make_prose("item", 30)
PASSAGE = make_paragraphs("passage", 30)
ONE_LINE = make_prose("one line", 3000)


def lines(*parts):
    return "\n".join(line for part in parts for line in part)


TEXTS = {
    **{n: lines(make_paragraphs(n, 5)) for n in range(20)},
    **{n: make_prose(n, 40).replace(" ", "## ") for n in range(20, 30)},
    30: "too short",
    31: None,
    40: lines(make_paragraphs(40, 4), PASSAGE),
    41: lines(PASSAGE, make_paragraphs(41, 4)),
    42: lines(make_paragraphs(3, 5)),
    50: ONE_LINE,
    51: ONE_LINE.replace(" ", "  ") + " more",
    52: lines(make_paragraphs(4, 5), make_paragraphs(52, 2)),
    60: lines(make_paragraphs(60, 3), [ITEM]),
    61: lines(make_paragraphs(61, 2), make_paragraphs(60, 3)),
}


def write_tables(spark, data_dir, docs):
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.range(5, 26).selectExpr("id AS doc_id", "int(id < 20) AS quality")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = make_documents(spark, [(1, ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def run_stages(spark, data_dir, docs):
    input_df = df = write_tables(spark, data_dir, docs)
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        stage(spark, df, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        yield (df := spark.read.parquet(f"{data_dir}/{name}"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, encode):
    *filtered, packed = run_stages(
        spark, tmp_path, make_documents(spark, TEXTS.items())
    )
    remaining_ids = set(TEXTS)
    for result, removed_ids in zip(
        filtered, (range(20, 32), [42], [51], [60]), strict=True
    ):
        remaining_ids -= set(removed_ids)
        assert sorted(row.doc_id for row in result.collect()) == sorted(remaining_ids)
    final = {row.doc_id: row for row in filtered[-1].collect()}
    assert {doc_id for doc_id, row in final.items() if row.text != TEXTS[doc_id]} == {
        41,
        52,
        61,
    }
    # The near-duplicate (52) keeps only its unique lines. So does 61, even though the document
    # with the first occurrence of its shared passage (60) is dropped later.
    assert all(
        final[doc_id].text == lines(make_paragraphs(doc_id, 2)) for doc_id in (52, 61)
    )
    assert all(row.n_chars == len(row.text) for row in final.values())
    token_counts = dict(collect_sorted_rows(packed.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(encode(row.text)) + 1 for doc_id, row in final.items()
    }


def test_handles_edge_cases_and_column_name_collisions(spark, tmp_path, odd_docs):
    *_, filtered, packed = run_stages(spark, tmp_path, odd_docs)
    assert collect_sorted_rows(
        packed.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(filtered, "doc_id")
    assert filtered.where("doc_id = 100").count() == 1
    assert filtered.where("doc_id = 101 OR doc_id IS NULL").count() == 4


def test_handles_empty_input(spark, tmp_path, no_docs):
    write_tables(spark, tmp_path, no_docs)
    entries_before = set(files.list_children(spark, files.get_shared_folder(spark)))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    (new_entry,) = (
        set(files.list_children(spark, files.get_shared_folder(spark))) - entries_before
    )
    assert new_entry.startswith("packing")


@pytest.mark.parametrize(
    "scan", [llm.scan_licenses, lambda docs: llm.judge_quality(docs, ())]
)
def test_row_level_operators_avoid_python_udfs_and_shuffles(
    spark, corpus_dir, capsys, scan
):
    scan(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
