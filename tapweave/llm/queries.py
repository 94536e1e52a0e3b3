"""Queries that run each corpus operator on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.llm.embedding_dedup import EmbeddingDedup
from tapweave.llm.encoding import TextEncoder
from tapweave.llm.html_extraction import extract_main_text
from tapweave.llm.jaccard_join import JaccardJoin
from tapweave.llm.language_id import LanguageModel
from tapweave.llm.mixing import mix_sources, repeating_weights
from tapweave.llm.packing import packing_layout
from tapweave.llm.secret_scan import PATTERN_KINDS, find_secrets
from tapweave.llm.substring_dedup import SubstringDedup
from tapweave.llm.tables import read_corpus_table, sanitize_text
from tapweave.llm.token_counts import count_tokens, sentence_sections

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep."""
    return EmbeddingDedup().components(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of every document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing_layout(
        docs, TextEncoder(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).drop("ids")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    return LanguageModel.fit(docs.where(~held_out)).predict(
        docs, ["doc_id", "held_out"]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, with its character count."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    single_line = F.replace("text", F.lit("\n"), F.lit(" "))
    return texts.withColumns(
        {"text": single_line, "n_chars": F.length("text").cast("long")}
    )


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence, based on the encoding of the whole document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, sentence_sections(sanitize_text()), TextEncoder())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text."""
    return (
        SubstringDedup()
        .apply(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution, in words, to a weighted mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, repeating_weights(SOURCE_WEIGHTS)).taken().drop("key")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets by kind, with a digest of the full pattern match spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, with_names=True).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )
