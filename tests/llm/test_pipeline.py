"""Integration tests for the pipeline stages and all operators on edge-case tables. The email address is synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import index_by_doc_id, pack_token_ids, plain_ids, random_text
from tests.support import create_df, sorted_tuples, write_parquet
from tillhouse.llm import plans
from tillhouse.schemas import INT, LONG, TEXT, schema, text_fields
from tillhouse.sources.scratch import materialize

# Names that collide with the operators' internal columns, plus a dotted name that looks like a nested field.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "edits",
    "kept",
    "keep_id",
    "size",
    "kind",
    "start",
    "stratum",
    "_word",
    "_bits",
    "_salt",
]
CONFLICTING_COLUMNS += ["row.text"]
DOCUMENT_SCHEMA = schema(
    {
        "source": TEXT,
        "doc_id": LONG,
        **text_fields("text", "lang"),
        "n_chars": LONG,
        **text_fields(*CONFLICTING_COLUMNS),
    }
)
LABEL_SCHEMA = schema({"doc_id": LONG, "quality": INT})

ARTICLE = random_text(1, 300)
LETTER = f"{random_text(2, 80)} write to ann@example.org today"
TEXTS = [
    (1, ARTICLE.replace(ARTICLE[200:210], " changed ", 1)),
    (2, ARTICLE),
    (3, ARTICLE),
    (4, LETTER),
    (4, LETTER),
    (5, "too short"),
    (6, "spam " * 100),
    (7, None),
    (8, ""),
    (9, random_text(3, 20_000)),
    (9, "a lesser text under the same id"),
    (None, random_text(4, 100)),
]
ROWS = [
    {
        "doc_id": doc_id,
        "text": text,
        "n_chars": len(text or ""),
        **dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS)),
    }
    for doc_id, text in TEXTS
]
PER_DOCUMENT_PLANS = [
    plans.license_scan,
    plans.token_file_round_trip,
    plans.near_copies,
    plans.quality_verdicts,
    plans.masked_token_counts,
    plans.personal_data_spans,
    plans.exact_copies,
]


def write_tables(data_dir, documents, labels) -> str:
    write_parquet(data_dir / "documents.parquet", documents, DOCUMENT_SCHEMA)
    write_parquet(data_dir / "labels.parquet", labels, LABEL_SCHEMA)
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        ROWS,
        [{"doc_id": 2, "quality": 1}, {"doc_id": 4}, {}],
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("nothing"), [], [])


def test_each_stage_transforms_documents_and_preserves_schema(spark, tables):
    docs, doc_ids_by_stage = plans.read_table(spark, tables), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert docs.dtypes == create_df(spark, [], DOCUMENT_SCHEMA).dtypes
        assert {row[-len(CONFLICTING_COLUMNS) :] for row in docs.collect()} == {
            tuple(CONFLICTING_COLUMNS)
        }
        doc_ids_by_stage.append(sorted(index_by_doc_id(docs, "text")))
    assert doc_ids_by_stage == [[1, 2, 3, 4, 9], [1, 3, 4, 9], [1, 4, 9], [1, 4, 9]]
    masked = LETTER.replace("ann@example.org", "[EMAIL]")
    assert index_by_doc_id(docs, "text", "n_chars")[4] == (masked, len(masked))

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert sorted_tuples(packed_df.where("doc_id = 4"), "ids") == [
        (pack_token_ids([*plain_ids(masked), 0]),)
    ]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tables):
    docs = plans.read_table(spark, tables)
    assert sorted(
        index_by_doc_id(corpus_pipeline.keep_one_copy(spark, docs, tables), "text")
    ) == [1, 3, 4, 5, 6, 8, 9]
    masked = index_by_doc_id(
        corpus_pipeline.mask_personal_data(spark, docs, tables), "text"
    )
    assert (sorted(masked), masked[7], masked[8]) == (list(range(1, 10)), None, "")


def test_pipeline_handles_empty_corpus(spark, empty_tables):
    packed_df = corpus_pipeline.run(spark, empty_tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS)
def test_returns_one_row_per_non_null_doc_id(spark, tables, empty_tables, plan):
    result_df = plan(spark, tables)
    empty_df = plan(spark, empty_tables)
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(1, 10))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_encoding_preserves_row_count(spark, tables, empty_tables):
    assert len(plans.byte_bpe_round_trip(spark, tables).collect()) == len(ROWS)
    assert plans.byte_bpe_round_trip(spark, empty_tables).collect() == []
