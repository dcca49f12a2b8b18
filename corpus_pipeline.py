"""A training corpus from raw documents: filtered, de-duplicated, cleaned and packed.

Each stage is a function of ``(spark, docs, data_dir)`` and works on everything
that the stage before it kept.  :func:`run` writes each stage's result to the
shared work folder and reads it back, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.credentials import find_secrets
from keyfold.llm.decontamination import find_passages
from keyfold.llm.jobs import END_OF_DOCUMENT, VOCABULARY, read_corpus
from keyfold.llm.language import identify_languages
from keyfold.llm.near_duplicates import near_duplicate_groups
from keyfold.llm.packing import pack_documents
from keyfold.llm.tokens import tokenizer_file
from keyfold.sinks import write_and_read


#: Languages of the corpus, and the least probability with which a document must be in one of them.
LANGUAGES = ("de", "en", "es", "fr")
LEAST_PROBABILITY = 0.8


def _bundled(docs: DataFrame) -> DataFrame:
    """Ids, texts and labels beside the whole row as one column, so that no result clashes with a column of the table."""
    return docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("document"))


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are surely in one of :data:`LANGUAGES`.

    Null texts and texts without letters go.  Repeated rows are judged each.
    """
    named = identify_languages(_bundled(docs), docs, carry=("document",))
    return named.filter(F.col("lang_pred").isin(*LANGUAGES) & (F.col("score") >= LEAST_PROBABILITY)).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    A repeated row stays once; documents without words stay.
    """
    copies = near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage; null and empty texts repeat none."""
    leaks = find_passages(docs, read_corpus(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark; a null text stays null."""
    others = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    clean = find_secrets(others, carry=("document",), redact=True)
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return clean.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 4096 tokens, with their token ids; a null text is an empty one."""
    return pack_documents(docs, tokenizer_file(VOCABULARY), END_OF_DOCUMENT, with_ids=True)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
