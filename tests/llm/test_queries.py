"""Tests for the queries on sample and empty tables, and for the pipeline on injected bad rows."""

import random
import re
from html import unescape
from zlib import crc32

import pytest

import corpus_pipeline
from forecourt.llm import queries, sql
from forecourt.session import run_concurrently, create_small_df
from forecourt.sources.extract import Extract
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    prose,
    apply_random_edits,
)
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    query_name,
    run_sql,
)

EXPECTED_SCHEMAS = {
    queries.text_probabilities: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double, n_subwords bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double,"
    " languages string",
    queries.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint,"
    " n_phone bigint, base_sha256 string, spans string",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, n_items bigint, items string,"
    " distance int",
    queries.document_licenses: "doc_id bigint, license string, probability double,"
    " similarity double, families string",
    queries.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double,"
    " taken bigint",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "benchmark"):
        Extract(spark, sample_dir).read(name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    collected = run_concurrently(
        spark, lambda query: query(spark, sample_dir).collect(), EXPECTED_SCHEMAS
    )
    return dict(zip(EXPECTED_SCHEMAS, collected))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=query_name)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    df = query(spark, empty_corpus)
    assert (", ".join(map(" ".join, df.dtypes)), df.collect()) == (
        EXPECTED_SCHEMAS[query],
        [],
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=query_name)
def test_returns_one_row_per_input_row(results, sample_dir, query):
    source = (
        "page_id FROM pages" if query is queries.page_texts else "doc_id FROM documents"
    )
    assert sorted(row[:1] for row in results[query]) == sorted(
        run_sql(f"SELECT {source}", sample_dir)[1]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.near_copies, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, sample_dir, empty_corpus, query, expected):
    assert_query_matches_sql(spark, query, expected, [sample_dir, empty_corpus])


def test_held_out_language_predictions_match_labels(results, sample_dir):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample_dir)[1])
    held_out = [row for row in results[queries.document_languages] if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_held_out_texts_are_excluded_from_training_and_score_near_baseline(results):
    rows = results[queries.text_probabilities]
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 1.15 * sum(
        row.base_score for row in held_out
    )


def test_extracts_exact_article_text_from_sample_pages(results, sample_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", part) for part in re.split("<h1>|<p>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = run_sql("SELECT page_id, html FROM pages", sample_dir)[1]
    texts = {row.page_id: row.text for row in results[queries.page_texts]}
    assert texts == {page_id: extract_article(html) for page_id, html in pages}


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(21)
    item, (*edge_cases, long_text) = prose(rng, 30), make_edge_case_texts(rng)
    texts = [prose(rng, 200, "bb" if n % 2 else "aa") for n in range(20)] + [long_text]
    rows = [
        (n, text, "bb" if n % 2 else "aa", [None, "web"][n > 6])
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        (None, prose(rng, 50)),
        (30, edge_cases[0]),
        (31, edge_cases[1]),
        (32, "12 345"),
    ]
    rows += [(40, texts[0]), (41, texts[0]), (50, apply_random_edits(rng, texts[1], 2))]
    rows += [(60, f"{prose(rng, 99)} {apply_random_edits(rng, item, 3)}")]
    benchmark_df = create_small_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = original_docs = make_documents(spark, rows)
    ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{None, 30, 31, 32}, {0, 40}, {50}, {60}]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, ids = spark.read.parquet(f"{tmp_path}/{name}"), ids - dropped_ids
        assert_rows_equal(
            docs, {row for row in original_docs.collect() if row.doc_id in ids}
        )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).select(
        "doc_id", "copy"
    )
    assert {doc_id for doc_id, _ in mixed_df.collect()} <= ids


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_downstream_filters_handle_uncleaned_rows(spark, empty_corpus, stage):
    rows = [(1, None), (2, "ka to"), (2, "ka to"), (None, "mi ra"), (3, " ")]
    filtered_df = stage(spark, make_documents(spark, rows), empty_corpus)
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [(1, None), (2, "ka to"), (3, " ")]
    )


def test_pipeline_runs_on_empty_corpus(spark, empty_corpus):
    mixed_df = corpus_pipeline.run(spark, empty_corpus)
    assert mixed_df.columns == [
        *Extract(spark, empty_corpus).read("documents").columns,
        "copy",
    ]
    assert mixed_df.isEmpty()
