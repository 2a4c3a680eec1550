"""End-to-end pipeline tests on a corpus with injected defects. All text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from heritor.llm.token_shards import read_token_shards
from heritor.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [(100 + i, generate_text(200, 100 + i), "abc"[i % 3]) for i in range(60)]
JUNK_DOCS = [
    (200 + i, generate_text(100, 200 + i).replace(" ", "$$$ "), "a") for i in range(30)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1], "b"), (301, CLEAN_DOCS[1][1] + " w1", "b")]
CONTAMINATED_DOC = (400, f"{generate_text(200, 400)} {generate_text(20, 401)}", "c")


def write_tables(spark, directory, rows):
    label_rows = [(row[0], 1) for row in CLEAN_DOCS[:40]] + [
        (row[0], 0) for row in JUNK_DOCS[:20]
    ]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(20, 401))], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{directory}/{name}.parquet")
    return spark.read.parquet(f"{directory}/documents.parquet")


def ids_of(table):
    return Counter(row.doc_id for row in table.select("doc_id").collect())


def test_each_stage_produces_expected_documents(spark, configure, tmp_path):
    configure({corpus_pipeline.OUTPUT_SETTING: str(tmp_path / "tokens")})
    tables = [
        write_tables(
            spark,
            tmp_path,
            [*CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC],
        )
    ]
    for _, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        tables.append(stage(stage_fn(spark, tables[-1], str(tmp_path))))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, written = map(ids_of, tables)
    assert set(raw - filtered) == {row[0] for row in JUNK_DOCS}
    assert set(filtered - deduplicated) == {300, 301} and set(
        deduplicated - decontaminated
    ) == {400}
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert mixed.total() == pytest.approx(1.5 * len(CLEAN_DOCS), abs=8)
    assert (
        written == mixed == ids_of(read_token_shards(spark, str(tmp_path / "tokens")))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    written = ids_of(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(written) == ({None, -(2**63), 1, 4, 5, 6, 7} if rows else set())
