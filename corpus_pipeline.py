"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet, which the next stage reads as input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tonegauge.filesystem import Location
from tonegauge.llm.decontamination import flag_contaminated
from tonegauge.llm.line_frequency import apply_quality_rules
from tonegauge.llm.mixing import replicate_rows, plan_mix
from tonegauge.llm.near_dedup import drop_near_duplicates
from tonegauge.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from tonegauge.llm.sharding import assign_shards
from tonegauge.session import build_session
from tonegauge.workspace import new_scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate, and strip boilerplate from the rest."""
    filtered_df = apply_quality_rules(_with_original_row(docs)).where("kept")
    cleaned = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return filtered_df.withColumn(
        "row", when(col("n_removed_lines") > 0, cleaned).otherwise(col("row"))
    ).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = flag_contaminated(
        _with_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Replicated rows keep their `doc_id`."""
    return replicate_rows(plan_mix(_with_original_row(docs), SOURCE_WEIGHTS)).select(
        "row.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to a subdirectory of `output_dir`, which defaults to a scratch path in the shared folder. Stages
    already completed there by an earlier run are skipped, so use a new output directory for new input.
    """
    output_root = Location(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_root / name
        if not stage_dir.exists():
            with scratch_scope(spark), stage_dir.staged() as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(temp_dir.uri)
        docs = spark.read.parquet(stage_dir.uri)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the original columns in `row` to avoid collisions with operator outputs."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
