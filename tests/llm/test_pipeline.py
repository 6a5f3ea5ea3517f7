"""Pipeline integration tests. The corpus, low-quality texts and question are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfline.llm import bpe, jobs
from shelfline.scratch import materialize
from tests.builders import table, values
from tests.llm.corpus import documents, generate_text, with_extra_columns

QUESTION = generate_text(901, 20)
PASSAGE = generate_text(902, 60)
ARTICLE = generate_text(903, 50_000)
NORMAL_DOCS = [(n, generate_text(n, 80)) for n in range(30)]
LOW_QUALITY_DOCS = [
    (n, "$$$ ".join(generate_text(n, 80).split())) for n in range(100, 110)
]
INJECTED_DOCS = [
    (200, ARTICLE),
    (201, f"{ARTICLE} appended"),
    (210, f"{generate_text(210, 200)} {PASSAGE}"),
    (211, f"{PASSAGE}\n{generate_text(211, 200)}"),
    (212, PASSAGE),
    (220, f"{generate_text(220, 100)} {QUESTION}"),
]
EDGE_CASE_DOCS = [
    (300, None),
    (301, ""),
    (None, generate_text(302, 80)),
    NORMAL_DOCS[0],
    (1, generate_text(303, 80)),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    docs = documents(spark, rows).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text"),
        }
    )
    tables = {
        "documents": with_extra_columns(
            docs, "score", "n_words", "n_removed", "coverage", "token_ends"
        ),
        "labels": table(
            spark, "doc_id long, quality int", [(n, int(n < 100)) for n in range(110)]
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, tokenizer_dir):
    """Return the input documents followed by the output of each stage."""
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        NORMAL_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_DOCS,
    )
    stage_dfs = [jobs.read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(results):
    ids = [df.select("doc_id") for df in results]
    dropped = [
        values(a.exceptAll(b), "doc_id") for a, b in zip(ids, ids[1:], strict=False)
    ]
    assert dropped == [list(range(100, 110)), [0, 201, 301], [212], [220], []]


def test_all_stages_except_last_preserve_schema(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes
        assert set(values(df, "score", "n_words", "row")) == {("clutter",) * 3}
    assert results[-1].dtypes[: len(results[0].columns)] == results[0].dtypes


def test_removes_only_later_occurrence_of_duplicate_passage(results):
    changed = results[3].exceptAll(results[2])
    expected_text = generate_text(211, 200)
    assert values(changed, "doc_id", "text", "n_chars") == [
        (211, expected_text, len(expected_text))
    ]


def test_tokens_decode_to_retained_text(results):
    decoded = bpe.decode(
        results[-1], bpe.read_rank_file(jobs.tokenizer_path(jobs.RANK_FILE))
    )
    assert all(
        (text or "") == actual
        for text, actual in values(decoded, "text", "decoded_text")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
