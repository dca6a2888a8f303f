"""Training corpus pipeline: filter, deduplicate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds the
labels and the benchmark (see ``wharfline.llm.tables``). All stages but the last return their input
columns, including any extra ones. Null and empty texts pass every filter, long texts are never
truncated, the second stage removes duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wharfline.llm import decontamination, line_dedup, near_dedup, sentence_pieces
from wharfline.llm.piece_table import PieceTable
from wharfline.llm.queries import PIECE_MODEL, TOXICITY_THRESHOLD, tokenizer_path
from wharfline.llm.tables import load
from wharfline.llm.toxicity import ToxicityModel
from wharfline.llm.workspace import CheckpointWorkspace, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return ToxicityModel.train(docs, load(spark, sf_dir, "labels")).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that lose every line."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids, a token count and a round-trip check to each document."""
    return sentence_pieces.encode(
        docs, PieceTable.read(tokenizer_path(PIECE_MODEL)), verify=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with CheckpointWorkspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
