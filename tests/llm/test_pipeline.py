import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import create_arrow_table, assert_same_rows
from tests.llm.corpora import prose

SCHEMA = "doc_id bigint, text string, lang string, score string, kept string, matches string, decoded string"
BENCHMARK_ITEM = prose(500, 30)


def write_corpus(corpus_dir, rows, labels, items):
    tables = {
        "documents": create_arrow_table(SCHEMA, rows),
        "labels": create_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": create_arrow_table("item_id bigint, text string", items),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 100 + doc_id**2) for doc_id in range(40)}
    dropped_by_stage = {
        "language_id": {100: None, 101: "", 102: "12 34", 103: "日本語のテキストです"},
        "quality_classifier": {
            200 + n: " | ".join(prose(200 + n, 100 + 9 * n).split()) for n in range(12)
        },
        "near_dedup": {300: clean[20], 301: clean[20].replace(" ", " more ", 1)},
        "decontamination": {400: f"{prose(400, 100)} {BENCHMARK_ITEM}"},
    }
    texts = clean | {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    rows = [
        (doc_id, text, "aa" if doc_id < 30 else None, *["mine"] * 4)
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, prose(600, 200), "aa", *[None] * 4)]
    labels = [(doc_id, 1) for doc_id in range(0, 40, 2)] + [
        (doc_id, 0) for doc_id in range(200, 208)
    ]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        if name in dropped_by_stage:
            rows = [row for row in rows if row[0] not in dropped_by_stage[name]]
            assert_same_rows(docs, rows)
    assert_same_rows(
        docs.select("doc_id", "decodes_back"), [(row[0], True) for row in rows]
    )


def test_filters_keep_all_rows_when_training_data_is_insufficient(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, prose(1)), (2, None)], [(1, 0)], [])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.keep_known_languages,
        corpus_pipeline.keep_good_documents,
    ):
        assert stage(spark, docs, corpus_dir).count() == 2


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "decodes_back"]
        and result.isEmpty()
    )
