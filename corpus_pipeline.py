"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All but
the last return the `documents` schema and drop any extra columns. Empty input produces empty
output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.llm.encoding import TextEncoder
from tapweave.llm.jaccard_join import JaccardJoin
from tapweave.llm.language_id import LanguageModel
from tapweave.llm.mixing import mix_sources, repeating_weights
from tapweave.llm.packing import packing_layout
from tapweave.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from tapweave.llm.secret_scan import redact_secrets
from tapweave.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    materialize_and_free_shuffles,
)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least `MIN_LANGUAGE_SCORE`.

    The model is trained on the documents' own labels, and its predictions fill in missing labels.
    Null texts and texts without letters are dropped. The result is empty if no document is labeled.
    """
    scored_df = LanguageModel.fit(docs).predict(docs, DOCUMENT_COLUMNS)
    filtered_df = scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID in each cluster."""
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero to three times."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, repeating_weights(SOURCE_WEIGHTS)).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token `ids`. Each copy of a document is packed."""
    return packing_layout(docs, TextEncoder(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return docs
