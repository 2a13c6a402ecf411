"""Turn a table of raw documents into packed training sequences, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables.
Its result is written to the shared folder and read back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import exact_index, language, packing, repeats, simhash
from barlake.llm.queries import tokenizer_file
from barlake.llm.rows import materialise
from barlake.sources.tables import read_table

#: Bytes of the shortest passage that is cut wherever it occurs twice: some 50 words of prose with short words.
PASSAGE_BYTES = 250


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the corpus."""
    model = language.train(docs.where(language.fold() != 2))
    return language.identify(docs, model).where("not language.rejected").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_index.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; ``n_chars`` follows the text."""
    new = {"text": F.col("kept").alias("text"), "n_chars": F.length("kept").cast("long").alias("n_chars")}
    return repeats.remove_repeats(docs, PASSAGE_BYTES).select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
