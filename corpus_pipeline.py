"""From raw documents to packed token sequences for training, in five stages.

Each stage gets the documents that the one before it kept, as a table that was
written and read back, and returns documents with the same columns. The last
returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerforge.llm.common import keep, read_table
from layerforge.llm.language import in_one_language
from layerforge.llm.mixing import mixed_documents
from layerforge.llm.packing import pack_documents
from layerforge.llm.simhash import one_of_each_group
from layerforge.llm.substrings import texts_without_repeats
from layerforge.llm.tokens import read_tokenizer


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told."""
    return in_one_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere."""
    return texts_without_repeats(docs, length=200)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out the sources until each has its share of the words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids into sequences of 2048."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
