"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Null, empty, long and duplicate documents
are handled as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.columns import unique_column_name
from hitmill.llm.decontamination import find_contamination
from hitmill.llm.mixing import assign_round_robin_weights, mix_sources, repeat_documents
from hitmill.llm.quality_classifier import classify, co_train
from hitmill.llm.queries import SOURCE_WEIGHTS
from hitmill.llm.simhash import drop_near_duplicates
from hitmill.llm.substrings import remove_repeated_passages
from hitmill.llm.tables import read_defect_labels, read_table
from hitmill.sources.scratch import Checkpoint, scratch_scope

# Follows Lee et al. (2022). A lower threshold would strip quotations from legitimate text.
PASSAGE_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier labels as low quality or toxic."""
    model = co_train(docs, read_defect_labels(spark, sf_dir))
    packed, struct_col = _pack_original_columns(docs)
    return _restore_original_columns(
        classify(packed, model).filter("kept"), struct_col, docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    packed, struct_col = _pack_original_columns(docs)
    deduped = remove_repeated_passages(
        packed.select("doc_id", "text", struct_col), PASSAGE_WORDS
    )
    deduped = deduped.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col(struct_col)["n_chars"]
        )
        deduped = deduped.withColumn(
            struct_col, F.col(struct_col).withField("n_chars", n_chars)
        )
    return _restore_original_columns(deduped, struct_col, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    packed, struct_col = _pack_original_columns(docs)
    flagged = find_contamination(packed, read_table(spark, sf_dir, "benchmark"))
    return _restore_original_columns(
        flagged.filter("NOT contaminated"), struct_col, docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document and ``epoch`` in which it is sampled."""
    packed, struct_col = _pack_original_columns(docs)
    mixed = repeat_documents(
        mix_sources(packed, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )
    return _restore_original_columns(mixed, struct_col, docs.drop("epoch"), "epoch")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each output to Parquet for the next stage.

    After each write, the previous checkpoint and the stage's scratch tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = Checkpoint("documents")
    for _, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs, _ = checkpoint.save(stage(spark, docs, sf_dir))
    return docs


def _pack_original_columns(docs: DataFrame) -> tuple[DataFrame, str]:
    """Copy all columns except ``text`` into a struct so that operators cannot overwrite them."""
    struct_col = unique_column_name(docs, "own")
    return docs.withColumn(struct_col, F.expr("struct(* EXCEPT (text))")), struct_col


def _restore_original_columns(
    df: DataFrame, struct_col: str, original: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = [
        name if name == "text" else F.col(struct_col)[name].alias(name)
        for name in original.columns
    ]
    return df.select(*columns, *extra_cols)
