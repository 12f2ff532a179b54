"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the labels and
benchmark tables. Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from munipanel import build_session
from munipanel.llm.decontamination import split_question_answer, drop_contaminated
from munipanel.llm.near_duplicates import drop_near_duplicates
from munipanel.llm.packing import describe_packing
from munipanel.llm.quality import CLEAN, fit_on_labels, filter_by_quality
from munipanel.llm.repeats import remove_repeats
from munipanel.llm.tables import read_table
from munipanel.scratch import stage_to_parquet


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop junk, toxic, null and blank texts."""
    return filter_by_quality(docs, fit_on_labels(spark, sf_dir), CLEAN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group (nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and drop fully duplicated documents.

    `n_chars` is recomputed for modified texts. Null texts, empty texts and duplicate rows are left unchanged.
    """
    # Nest the input columns in a struct so the metrics added by `remove_repeats` cannot overwrite them.
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeats(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_removed") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and training step. Null text yields only an EOS token."""
    return describe_packing(docs)


STAGES = [
    ("quality", keep_clean_prose),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("input", help="folder with the documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the table of packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
