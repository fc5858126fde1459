"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept: toxic documents go, one document of each group
of near copies stays, benchmark passages are cut out, personal data is replaced, and the rest is
packed.  Every stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import decontaminate, packing, shingle_join, surrogates, toxicity
from paddock.llm.stage import staged
from paddock.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    chain = toxicity.toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.predict_chain(docs, chain).filter("p_toxic < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies (80 % of five-word shingles) the document with the smallest doc_id.

    Documents without words are no copies of each other and stay; repeated rows count once.
    """
    groups = shingle_join.similar_documents(docs)
    others = staged(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(others, "doc_id", "left_anti").distinct()


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold; those with nothing else go."""
    found = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    hit = F.size("spans") > 0
    text = F.when(hit, decontaminate.without_spans("text", "spans")).otherwise(F.col("text"))
    cut = found.withColumn("text", text).filter(~hit | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return cut.withColumn("n_chars", F.when(hit, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    replaced = surrogates.replace_entities(docs, key="example key")
    return replaced.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 4,096."""
    return packing.pack(staged(packing.token_pieces(docs, packing.default_tokenizer()), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmarks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
