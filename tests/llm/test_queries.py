"""Tests for the corpus queries on sample data and empty tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from repurchase.llm import queries, sql
from repurchase.llm.corpus import get_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpora import sample_corpus_path
from tests.support import (
    roc_auc,
    assert_matches_sql,
    assert_same_rows,
    as_pandas,
    collect_rows,
    run_sql,
    sql_to_pandas,
)

pytestmark = pytest.mark.sample_data

QUERIES = [
    queries.near_duplicate_documents,
    queries.packed_sequences,
    queries.sentencepiece_round_trip,
    queries.repeated_passages,
    queries.warc_round_trip,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.near_duplicate_embeddings,
    queries.document_languages,
    queries.nearest_embeddings,
]


@pytest.fixture(scope="module")
def result(start_query):
    futures = {query: start_query(query, sample_corpus_path()) for query in QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    return collect_rows(
        run_sql("SELECT doc_id, text FROM documents", sample_corpus_path())
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    return np.stack(
        sql_to_pandas("FROM embeddings ORDER BY vec_id", sample_corpus_path()).embedding
    ).astype(float)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_corpus_path()}/{table}.parquet").empty_table(),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_packing_wastes_under_one_percent(result, texts):
    pieces = as_pandas(result(queries.packed_sequences))
    loads = pieces.groupby("sequence_id").length.sum()
    assert (
        loads.max() <= 1024
        and loads.mean() > 0.99 * 1024
        and pieces.doc_id.nunique() == len(texts)
    )


def test_sentencepiece_digests(result, texts):
    processor = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(result(queries.sentencepiece_round_trip), expected)


def test_repeated_passages(result, texts):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256_hex(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in brute_force.remove_repeated_passages(
            texts
        ).items()
    ]
    assert_same_rows(result(queries.repeated_passages), expected)


def test_near_duplicate_documents(result):
    assert_matches_sql(
        result(queries.near_duplicate_documents),
        sql.SHINGLE_GROUPS,
        sample_corpus_path(),
    )


def test_warc_round_trip(result):
    assert_matches_sql(
        result(queries.warc_round_trip), sql.ARCHIVED_PAGES, sample_corpus_path()
    )


def test_secret_spans(result, texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = brute_force.pattern_spans(text, whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            doc_id,
            *map(serialized.count, ("assign", "access", "hex")),
            sha256_hex(serialized),
            serialized,
        )

    assert_same_rows(
        result(queries.secret_spans), [build_expected_row(*row) for row in texts]
    )


def test_toxicity_of_held_out_documents(result):
    predictions = as_pandas(result(queries.toxicity_scores))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    holdout = predictions[predictions.held_out].merge(
        sql_to_pandas("FROM labels", sample_corpus_path())
    )
    assert (
        roc_auc(holdout.toxic == 1, holdout.score) > 0.9
        and (holdout.predicted == holdout.toxic).mean() > 0.95
    )


def test_languages_of_held_out_documents(result):
    predictions = as_pandas(result(queries.document_languages))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    holdout = predictions[predictions.held_out].merge(
        sql_to_pandas("FROM documents", sample_corpus_path())
    )
    assert (holdout.lang_pred == holdout.lang).mean() > 0.98


def test_near_duplicate_embeddings(result, vectors):
    clusters = brute_force.cosine_clusters(vectors)
    expected = [
        (vec_id, int(n_links), root, vec_id == root)
        for vec_id, (n_links, root) in clusters.items()
    ]
    assert_same_rows(result(queries.near_duplicate_embeddings), expected)


def test_recall_of_nearest_embeddings(result, vectors):
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 100)
        for vec_id in brute_force.nearest_neighbour_indices(vectors, query_id)
    }
    actual = set(
        collect_rows(result(queries.nearest_embeddings).select(["query_id", "vec_id"]))
    )
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables(result_of, empty_corpus, query):
    assert len(result_of(query, empty_corpus)) == 0
