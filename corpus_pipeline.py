"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them in the same
columns, changed or fewer; the last returns the ids of every token piece and their place
in a sequence. Stage results are written under the shared checkpoint folder and read
again, so a lost executor never sets a later stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import near_duplicates, packing, passages, pseudonyms, quality_rules
from downfield.llm.byte_pairs import read_spec
from downfield.llm.marks import possibly_listed
from downfield.session import stored


def with_text(work: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of documents from ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    changed = ~text.eqNullSafe(F.col("row.text"))
    return work.select(*[F.when(changed, new[c]).otherwise(F.col(f"row.`{c}`")).alias(c) if c in new else F.col(f"row.`{c}`").alias(c)
                         for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    judged = quality_rules.judge(docs.select(F.struct("*").alias("row"), "text"))
    return judged.where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, percent=80, size=5)
    copies = stored(groups.where(~F.col("kept")).select("doc_id"), "copies")
    marked = possibly_listed(docs, copies, "doc_id")
    return marked.where("NOT _listed").select(docs.columns).union(
        marked.where("_listed").join(copies, "doc_id", "left_anti").select(docs.columns))


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that occur more than once; other texts stay as they are."""
    work = passages.remove_repeats(docs.select(F.struct("*").alias("row"), "doc_id", "text"), window=50)
    return with_text(work, docs.columns, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def hide_persons(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    work = pseudonyms.pseudonymize(docs.select(F.struct("*").alias("row"), "text"), pseudonyms.secret_key(spark))
    return with_text(work, docs.columns, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack_texts(docs, read_spec("byte_bpe_50k.json"), room=2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("repeated passages", drop_passages),
    ("personal data", hide_persons),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
