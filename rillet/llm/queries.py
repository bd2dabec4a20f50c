"""Ready-to-run queries ``(spark, data_dir) -> DataFrame`` over documents, pages and vectors.

Each reads its whole table from the data folder. Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    byte_encoding,
    collocations,
    language_id,
    main_text,
    packing,
    piece_encoding,
    ranked_search,
    token_counts,
    token_files,
)
from rillet.llm.fingerprints import fingerprint_documents
from rillet.llm.line_dedup import drop_repeated_runs
from rillet.llm.ngram_join import near_duplicates
from rillet.llm.vector_dedup import link_vectors
from rillet.llm.word_tokens import read_tokenizer
from rillet.session import scratch_path
from rillet.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
END_ID = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprints of all documents and of an edited copy of each."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def _held_out(doc_id: str) -> Column:
    """A fifth of the documents, chosen by a checksum of the id, for testing."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    fragments = language_id.training_fragments(documents.where(~_held_out("doc_id")))
    predicted = language_id.identify(documents, language_id.train(fragments))
    return predicted.select(
        "doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(tokenizer_path(WORD_TOKENIZER)),
        SEQUENCE_TOKENS,
        SEPARATOR_ID,
    )
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents, and which exceed a sequence of 2048."""
    definition = read_tokenizer(tokenizer_path(WORD_TOKENIZER))
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), definition, SEQUENCE_TOKENS
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded into pieces and decoded again, with the ids' checksum."""
    model = piece_encoding.read_pieces(tokenizer_path(PIECE_TOKENIZER))
    encoded = piece_encoding.encode_documents(read_table(spark, data_dir, "documents"), model)
    decoded = piece_encoding.decode_documents(encoded, model)
    return decoded.select("doc_id", "n_tokens", "ids_crc32", F.sha2("text", 256).alias("text_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label linked at a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less every later copy of a passage of 50 words or more."""
    deduplicated = drop_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and their places read back from the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        read_tokenizer(tokenizer_path(WORD_TOKENIZER)),
        END_ID,
    )
    return token_files.token_index(token_files.read_token_files(spark, path))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_on_layouts(pages))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of those that occur 100 times or more."""
    return collocations.mine_phrases(read_table(spark, data_dir, "documents"), 100, 2000)


def byte_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of all documents' byte-level token ids, and of the texts decoded from them."""
    definition = read_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    encoded = byte_encoding.encode_documents(read_table(spark, data_dir, "documents"), definition)
    decoded = byte_encoding.decode_documents(encoded, definition)
    id_text = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(id_text, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10
    )
