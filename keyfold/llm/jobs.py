"""Corpus jobs over the tables of a data folder.

Each job takes ``(spark, data_dir)``, runs one operation over a whole table and
returns the columns that its readers need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.credentials import KINDS, find_secrets
from keyfold.llm.decontamination import find_passages
from keyfold.llm.divergence import source_divergence
from keyfold.llm.language import identify_languages
from keyfold.llm.near_duplicates import near_duplicate_groups
from keyfold.llm.nearest import top_products
from keyfold.llm.packing import pack_documents
from keyfold.llm.phrases import fixed_phrases
from keyfold.llm.repeats import remove_repeats
from keyfold.llm.sampling import held_out
from keyfold.llm.tokens import count_tokens, tokenizer_file
from keyfold.llm.toxicity import score_toxicity
from keyfold.llm.vectors import similar_vectors
from keyfold.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
#: Marks the end of a document inside a packed sequence.
END_OF_DOCUMENT = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file(VOCABULARY), END_OF_DOCUMENT)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; one of each is kept."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"), shingle_words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark passage, exactly or nearly."""
    return find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    part = held_out("doc_id", 4, 2)
    return identify_languages(docs, docs.filter(~part)).select("doc_id", part.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(read_corpus(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(read_corpus(spark, data_dir, "embeddings"), least=0.95)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s.kind.isin(*KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic")
    part = held_out("doc_id", 5, 0)
    scored = score_toxicity(docs, docs.select("doc_id", "text").filter(~part).join(labels, "doc_id"))
    return scored.select("doc_id", part.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source of a language, how far the other sources are from it, and the terms it overuses."""
    return source_divergence(read_corpus(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of each language."""
    return fixed_phrases(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_products(vectors.filter("vec_id % 50 = 0"), vectors)
