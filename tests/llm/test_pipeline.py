import zlib
from collections import Counter

import corpus_pipeline
from duebook.operators.bounded import create_small_dataframe
from duebook.sources.workspace import materialize
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text


def write_benchmark(spark, data_dir):
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(777, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    rows = [
        (n, generate_text(n, 80), "aa", "common" if n % 10 else "rare")
        for n in range(60)
    ]
    rows += [
        (100, generate_text(100, 80).upper()),
        (101, generate_text(5, 80).capitalize()),
    ]
    rows += [
        (102, f"{generate_text(102, 80)} {generate_text(777, 20)}"),
        *make_edge_case_rows(),
    ]
    docs_df = input_df = make_corpus(spark, rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    clean_ids = Counter([*range(60), 9006, 9007, 9007, None])
    assert ids_by_stage["quality_rules"] == clean_ids + Counter([101, 102, 9007])
    assert ids_by_stage["simhash_dedup"] == clean_ids + Counter([102])
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        set(ids_by_stage["source_mix"]) <= set(clean_ids)
        and ids_by_stage["source_mix"][10] == 3
    )

    manifest = docs_df.collect()
    checksums = Counter(
        (row.doc_id, zlib.crc32(row.text.encode())) for row in previous_df.collect()
    )
    assert Counter((row.doc_id, row.text_crc32) for row in manifest) == checksums
    shard_counts = Counter(row.shard for row in manifest)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in manifest) == expected_slots


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
