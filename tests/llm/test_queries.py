"""Test the corpus queries' output columns and invariants, and the end-to-end pipeline."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tallyflow.llm import queries, tables
from tallyflow.llm.__main__ import main
from tallyflow.plans.workspace import materialize
from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    generate_random_words,
    write_corpus,
)

# Fake credential for testing.
LICENSE_AND_SECRET_TEXT = (
    "É: MIT license, CC BY-NC 4.0 and the mit LICENSE. token=0123456789abcdef01234567"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*EDGE_CASE_DOCS, (9, LICENSE_AND_SECRET_TEXT)]
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents=rows)


def test_exact_copies_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet/*.parquet'"
        )
        assert to_multiset(queries.exact_copies(spark, corpus)) == to_multiset(
            connection.sql(queries.EXACT_COPIES_SQL).fetchall()
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "of_null", "of_notice"),
    [
        (
            queries.license_findings,
            (0, 0, None, None, "", "", 0.0),
            (14, 3, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.8),
        ),
        (
            queries.secret_findings,
            (0, 0, 0, sha256(""), ""),
            (1, 0, 1, sha256("assign:50:80,hex:56:80"), "assign:50:80,hex:56:80"),
        ),
        (
            queries.shard_assignment,
            (1, 0, "key"),
            (82, zlib.crc32(LICENSE_AND_SECRET_TEXT.encode()), "key"),
        ),
        (queries.source_mix, (0, 120_053, 120_053, 0), (11, 120_053, 120_053, 11)),
        (queries.benchmark_overlaps, (False, 0, "", ""), (False, 0, "", "")),
        (queries.deduplicated_lines, ("", 0, ""), (LICENSE_AND_SECRET_TEXT, 0, "")),
    ],
)
def test_returns_one_row_per_document(spark, corpus, query, of_null, of_notice):
    rows = query(spark, corpus).collect()
    values_by_id = {row.doc_id: row[1 : 1 + len(of_null)] for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and (
        values_by_id[1],
        values_by_id[9],
    ) == (of_null, of_notice)


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials for testing.
    expected = {
        f'𝔘 Token = "{"0" * 24}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"api_key:AKIA{'A' * 16} passwd=short": (1, 1, 0, "assign:0:28,access:8:28"),
        "secret=r8Zq2LmX0vTb7NcY4kWp9HsD1": (1, 0, 0, "assign:0:32"),
    }
    docs = spark.createDataFrame(
        list(enumerate(expected)), "doc_id bigint, text string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (*counts, sha256(spans), spans) for *counts, spans in expected.values()
    ]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(6)
    words_by_id = {n: generate_random_words(rng, 100, 400) for n in range(100, 400)}
    # "grob" is a made-up placeholder for a toxic word.
    toxic_ids = set(range(100, 160))
    duplicate_ids = {200, 201}
    contaminated_ids = {210}
    benchmark_item = generate_random_words(rng, 20)
    words_by_id |= {n: words_by_id[n] + ["grob"] * 2 for n in toxic_ids}
    words_by_id |= {
        200: words_by_id[190],
        201: apply_random_edits(rng, words_by_id[190], 1),
        210: words_by_id[210] + benchmark_item,
    }
    rows = [
        *((n, " ".join(words)) for n, words in words_by_id.items()),
        *EDGE_CASE_DOCS,
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in rows],
        labels=[(n, None, int(n in toxic_ids)) for n in words_by_id],
        benchmark=[(0, " ".join(benchmark_item))],
    )

    docs = documents(spark, rows).selectExpr(
        "*", "IF(doc_id % 4 = 0, NULL, 'web') AS source"
    )
    stage_id_counts = [Counter(doc_id for doc_id, _ in rows)]
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.columns == docs.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        stage_id_counts.append(
            Counter(row.doc_id for row in result_df.select("doc_id").collect())
        )
        docs = result_df
    assert [
        set(before - after)
        for before, after in zip(stage_id_counts, stage_id_counts[1:4])
    ] == [toxic_ids, duplicate_ids | {5, 6, None}, contaminated_ids]
    assert stage_id_counts[4][220] == 3 and stage_id_counts[5] == stage_id_counts[4]
    assert_preserves_extra_columns(docs)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert result_df.columns == [
        *tables.load(spark, str(tmp_path), "documents").columns,
        "shard",
        "slot",
    ]
    assert result_df.isEmpty()


def test_cli_writes_report(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.__main__.get_session", lambda name: spark)
    main(["exact_copies", corpus, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(EDGE_CASE_DOCS) + 1
