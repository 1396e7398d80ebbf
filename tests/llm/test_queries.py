from collections import Counter
import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyfolio.definitions import load_sql_definition
from tallyfolio.llm import queries
from tallyfolio.llm.corpus import read_documents
from tallyfolio.sources.scratch import materialize
from tests.llm.support import to_table, split_words
from tests.support import to_multiset, records


@pytest.fixture(scope="module")
def no_documents(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("no-documents")
    pq.write_table(to_table([]), input_dir / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        input_dir / "labels.parquet",
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def sample(sample_dir) -> dict[int, dict]:
    """Return the sample documents keyed by doc_id, each with its quality label (None if unlabelled)."""
    documents, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return {row["doc_id"]: row for row in documents.join(labels, "doc_id").to_pylist()}


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.exact_dedup, "exact_dedup"),
        (queries.line_dedup, "line_dedup"),
        (queries.near_dedup, "near_dedup"),
        (queries.quality_rules, "text_measures"),
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query, definition):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(load_sql_definition(definition)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.language_id,
        queries.personal_data,
        queries.line_dedup,
        queries.near_dedup,
        queries.source_mix,
        queries.bpe_round_trip,
        queries.quality_classifier,
        queries.quality_rules,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sample):
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert len(held_out) == pytest.approx(len(sample) / 4, rel=0.1)
    assert sum(
        row.lang_pred == sample[row.doc_id]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)


def test_classifier_keeps_high_quality_and_drops_unseen_low_quality_documents(
    spark, sample_dir, sample
):
    confusion = Counter(
        (sample[row.doc_id]["quality"], row.kept)
        for row in queries.quality_classifier(spark, sample_dir).collect()
    )
    assert confusion[1, False] <= 0.02 * confusion[1, True]
    assert confusion[0, True] <= 0.15 * confusion[0, False]


def test_classifier_recall_on_held_out_labels(spark, sample_dir, sample, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    train_labels = labels[::2]
    test_labels = labels[1::2]
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    predictions = dict(
        queries.quality_classifier(spark, str(tmp_path))
        .select("doc_id", "kept")
        .collect()
    )
    confusion = Counter(
        (sample[doc_id]["quality"], predictions[doc_id])
        for doc_id in test_labels["doc_id"].to_pylist()
    )
    assert confusion[1, True] >= 0.95 * (
        confusion[1, True] + confusion[1, False]
    ), confusion
    assert confusion[0, False] >= 0.8 * (
        confusion[0, True] + confusion[0, False]
    ), confusion


def test_each_pipeline_stage_takes_effect(spark, sample_dir, sample):
    docs = read_documents(spark, sample_dir)
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        stage_outputs.append(records(docs))
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs
    ids = [{row["doc_id"] for row in rows} for rows in stage_outputs]

    assert set(sample) > ids[0] > ids[1] > ids[2] > ids[3] == ids[4]
    assert ids[0] >= {
        doc_id
        for doc_id, row in sample.items()
        if row["quality"] == 1 and len(split_words(row["text"])) >= 50
    }
    assert len(exact_deduped) == len(
        {"".join(split_words(row["text"])) for row in filtered}
    )
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.01)
    assert len(ids[3]) < len(mixed) == len(encoded)
    assert all(
        row["decoded_sha256"]
        == hashlib.sha256(sample[row["doc_id"]]["text"].encode()).hexdigest()
        for row in encoded
    )
