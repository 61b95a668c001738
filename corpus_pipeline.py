"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it left, written as Parquet and read again, so a lost
executor never costs more than the current stage.  ``run`` does all of them; ``STAGES`` lets a
scheduler run them one by one.  A stage is a function of the session, its documents and the
folder of the corpus tables (which holds the ratings that the quality model learns from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import mixing, nearcopies, packing, personal, quality
from churnkit.llm.storage import read_corpus, stored
from churnkit.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model does not expect to be good and clean."""
    return quality.select_good(docs, quality.fitted_model(spark, docs, tables_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Of repeated rows one stays; rows without a doc_id are compared with nothing and stay.  Different
    texts that bear one doc_id are documents of their own.
    """
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a <> b")
    shared = stored(shared.select(F.col("doc_id").alias("shared")), "shared-ids")
    # Their keys are hashes below zero, clear of the usual ids.
    own = F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(-1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text").join(shared, F.col("doc_id") == F.col("shared"), "left")
    rows = rows.select("doc", "text", own.alias("key"))
    kept = nearcopies.near_copies(rows.select("key", "text"), length=5, percent=80, key="key").where("kept and key is not null")
    kept = stored(kept.groupBy("key").agg((F.count("*") > 1).alias("repeated")), "kept-ids")
    chosen = rows.join(kept, "key")
    # Only repeated rows have to meet; whole documents are costly to move.
    one = chosen.where("not repeated").union(chosen.where("repeated").dropDuplicates(["key"]))
    return one.select("doc").union(rows.where("key is null").select("doc")).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the text."""
    clean = personal.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in clean.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 1,024 ids."""
    return packing.packed(docs, default_tokenizer("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; the packed pieces."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
