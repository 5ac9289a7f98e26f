"""End-to-end tests of the five-stage pipeline on targeted cases and edge-case rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    encode_with_reference,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, to_records
from tickloom.llm.documents import stored

ITEM = generate_text("item", 25)
FOOTER = generate_text("footer", 12)
QUOTE = generate_text("quote", 12)


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, [(1, ITEM)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = [(i, f"{generate_text(i, 50)}\n{FOOTER}", "blog") for i in range(8)]
    rows += [
        (10 + i, f"{QUOTE}\n{generate_text(10 + i, 50)}", f"site{i}") for i in range(5)
    ]
    rows += [(20, f"{FOOTER}\nhello", "blog"), (21, "again and " * 40)]
    rows += [
        (30, generate_text(30, 200)),
        (31, generate_text(30, 200)),
        (32, apply_random_edits(generate_text(30, 200), 1, 2)),
    ]
    rows += [
        (40, f"{generate_text(40, 300)} {ITEM} {generate_text(41, 300)}"),
        *make_edge_case_documents(),
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs.schema
    id_counts = Counter(row[0] for row in rows)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        remaining = to_records(docs)
        previous_id_counts = id_counts
        id_counts = Counter(row["doc_id"] for row in remaining)
        dropped_ids_by_stage[name] = set(previous_id_counts - id_counts)
        assert docs.schema == schema
        assert all(row["n_chars"] == len(row["text"]) for row in remaining)
        assert {row["kept"] for row in remaining} == {"kept"}
    assert dropped_ids_by_stage == {
        "quality_rules": {20, 21, -5, -4, -3, -2, None, 2**62 + 2},
        "line_dedup": set(),
        "near_dedup": {31, 32, 9001},
        "decontamination": {40},
    }
    text_by_id = {row["doc_id"]: row["text"] for row in remaining}
    assert (text_by_id[7], text_by_id[13], text_by_id[14]) == (
        generate_text(7, 50),
        generate_text(13, 50),
        rows[12][1],
    )

    encoded = to_records(corpus_pipeline.bpe_encoding(spark, docs, data_dir))
    expected = zip(remaining, encode_with_reference(row["text"] for row in remaining))
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded) == Counter(
        (row["doc_id"], *ids) for row, ids in expected
    )


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [(1, "short")])
        ).count()
        == 0
    )
