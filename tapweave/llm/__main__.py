"""Apply a corpus operator to a Parquet table and write a new one: `python -m tapweave.llm --help`."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tapweave.llm.embedding_dedup import EmbeddingDedup
from tapweave.llm.encoding import TextEncoder
from tapweave.llm.fingerprints import document_anchors, fingerprint_documents
from tapweave.llm.html_extraction import extract_main_text
from tapweave.llm.jaccard_join import JaccardJoin
from tapweave.llm.language_id import LanguageModel
from tapweave.llm.mixing import mix_sources, repeating_weights
from tapweave.llm.packing import pack_sequences
from tapweave.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from tapweave.llm.secret_scan import find_secrets, redact_secrets
from tapweave.llm.substring_dedup import SubstringDedup
from tapweave.llm.tables import sanitize_text
from tapweave.llm.token_counts import count_tokens, sentence_sections
from tapweave.session import start_session
from tapweave.workspace import scratch_scope

COMMANDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "extract-text": extract_main_text,
    "identify-languages": lambda docs: LanguageModel.fit(docs).predict(docs),
    "find-near-duplicates": JaccardJoin().components,
    "drop-near-duplicates": JaccardJoin().deduplicate,
    "find-embedding-duplicates": EmbeddingDedup().components,
    "remove-repeats": SubstringDedup().apply,
    "fingerprint": fingerprint_documents,
    "index-anchors": document_anchors,
    "find-secrets": find_secrets,
    "redact-secrets": redact_secrets,
    "count-tokens": lambda docs: count_tokens(
        docs, sentence_sections(sanitize_text()), TextEncoder()
    ),
    "schedule-mix": lambda docs: mix_sources(
        docs, repeating_weights(SOURCE_WEIGHTS)
    ).schedule,
    "pack": lambda docs: pack_sequences(
        docs, TextEncoder(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = ArgumentParser(
        "tapweave.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--input", required=True, help="a table of documents, pages or embeddings"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = start_session(f"tapweave {args.command}", {})
    with scratch_scope(spark):
        COMMANDS[args.command](spark.read.parquet(args.input)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
