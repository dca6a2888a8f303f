"""Every operator with its production parameters, as ``query(spark, data_dir) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from wharfline.llm import (
    chat,
    decontamination,
    line_dedup,
    near_dedup,
    scoring,
    sentence_pieces,
    substring_dedup,
    top_k,
)
from wharfline.llm.html_extraction import Extractor
from wharfline.llm.piece_table import PieceTable
from wharfline.llm.ppm import PpmModel
from wharfline.llm.tables import load
from wharfline.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantised inner product, excluding self."""
    vector = top_k.quantise(col("embedding"), scale=256).alias("vector")
    items = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.search(items.filter("vec_id % 50 = 0"), items, k=5, exclude_own=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity of 0.85 and flag the ones to keep."""
    minhash = near_dedup.MinHash(threshold=0.85)
    return near_dedup.near_duplicate_classes(
        load(spark, data_dir, "documents"), minhash
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.dedup_lines(_texts(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its character count."""
    pages = load(spark, data_dir, "pages")
    text = Extractor.train_without_labels(pages).main_text(col("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35+ words. Return word counts and a hash of the remaining words."""
    deduped = substring_dedup.remove_repeats(_texts(spark, data_dir), window=35)
    words = trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic passages, holding out a third of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(folds=3)
    model = ToxicityModel.train(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted, "passages")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PPM and unigram log probabilities per document, holding out a fifth from training."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(folds=5)
    unigram = scoring.UnigramModel.train(docs.filter(~held_out))
    ppm = PpmModel.train(docs.filter(~held_out), lower_case=True)
    return scoring.score(docs, {"words": unigram, "ppm": ppm}).select(
        "doc_id",
        held_out,
        col("words.events").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigram.tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
        expr("-ppm.log10 / log10(2) / ppm.events AS bits_per_byte"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that it round-trips."""
    table = PieceTable.read(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = sentence_pieces.encode(_texts(spark, data_dir), table, verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each participant's view of each conversation as text and tokens, with masks."""
    views = chat.render_participant_views(load(spark, data_dir, "conversations"))
    vocab_path = tokenizer_path(CHAT_VOCABULARY, tokenizer_dir)
    return chat.with_token_masks(views, vocab_path).drop("messages")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matches."""
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(_texts(spark, data_dir), benchmark).drop(
        "text"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(folds: int) -> Column:
    fold = crc32(col("doc_id").cast("string")) % folds
    return equal_null(fold, lit(1)).alias("held_out")
