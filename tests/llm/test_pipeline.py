from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, create_df, generate_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 20)
MENU = generate_text("menu", 40)
CLEAN_TEXTS = {i: generate_text(i, 60) for i in range(60)} | {
    60: generate_text("long", 40_000)
}
INJECTED_TEXTS = {
    **{100 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    **{
        210 + 3 * i: f"{MENU}\n{generate_text(-i - 1, 60 if i else 5)}"
        for i in range(8)
    },
    300: CLEAN_TEXTS[1],
    301: replace_words(CLEAN_TEXTS[2], [59]),
    400: f"{generate_text('leak', 30)} {replace_words(ITEM, [9])}",
}


def write_tables(spark, data_dir, rows):
    colliding_columns = dict.fromkeys(
        ["row", "kept", "class_id", "contaminated", "size", "copy", "count"],
        lit("mine"),
    )
    create_df(spark, rows, COLUMNS).withColumns(colliding_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rows = [
        (i, text, None, ["a", "b", None][i % 3], len(text or ""))
        for i, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*rows, rows[5], (None, generate_text("no id", 30), None, None, None)],
    )
    sharded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduped, decontaminated, mixed = (
        Counter(df.collect()) for df in stage_dfs
    )

    assert {row.doc_id for row in filtered} == {
        *CLEAN_TEXTS,
        *range(213, 234, 3),
        300,
        301,
        400,
        None,
    }
    assert all(
        MENU not in row.text and row.n_chars in (len(row.text), None)
        for row in filtered
    )
    assert deduped <= filtered and sorted(
        row.doc_id for row in (filtered - deduped).elements()
    ) == [5, 300, 301]
    assert decontaminated <= deduped and [
        row.doc_id for row in deduped - decontaminated
    ] == [400]
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) == 3
    assert Counter(row[:-2] for row in sharded) == mixed and len(
        {row[-2:] for row in sharded}
    ) == len(sharded)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(sharded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"] and result.count() == 0
