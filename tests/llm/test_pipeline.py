"""Tests that each corpus pipeline stage removes only the bad data injected for that stage."""

import corpus_pipeline
from starledger.operators.frames import create_literal_df
from starledger.runtime.scratch import materialize
from tests.llm.texts import make_corpus, generate_text

BENCHMARK_ITEM = generate_text(99, 30)


def write_corpus(spark, corpus_dir, rows):
    make_corpus(spark, rows).write.parquet(str(corpus_dir / "documents"))
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark"))
    return spark.read.parquet(str(corpus_dir / "documents"))


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 80) for n in range(1, 31)}
    texts = clean_texts | {
        2: f"{clean_texts[1]}\n{clean_texts[2]}",
        41: "12 34 !!",
        42: clean_texts[3],
        43: clean_texts[4].replace(" ", "\n", 40).replace("\n", " ", 39),
        44: f"{generate_text(44, 80)} {BENCHMARK_ITEM}",
    }
    docs_df = write_corpus(
        spark, tmp_path, [(n, t, "north", f"s{n % 2}") for n, t in texts.items()]
    )
    schema, (*cleaning_stages, (_, mix_stage)) = docs_df.dtypes, corpus_pipeline.STAGES
    for bad_doc_id, (_, stage) in zip(range(41, 45), cleaning_stages):
        docs_df = materialize(stage(spark, docs_df, tmp_path))
        assert {row.doc_id for row in docs_df.collect()} == {
            *clean_texts,
            *range(bad_doc_id + 1, 45),
        }
        assert docs_df.dtypes == schema
    assert {row.doc_id: row.text for row in docs_df.collect()} == clean_texts
    mixed_rows = mix_stage(spark, docs_df, tmp_path).collect()
    assert 15 < len(mixed_rows) < 45 and all(
        row.text == clean_texts[row.doc_id] for row in mixed_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
