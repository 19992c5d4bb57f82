"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists (name, function). Every function takes the session, the
documents that the stage before kept, and the folder of input tables; all but
the last return documents again, with the columns they came with. ``run``
applies them to the documents table of a folder, writing each stage's result to
the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.mixing import mix_sources
from ridegrid.llm.neardup import near_duplicates
from ridegrid.llm.packing import pack_documents
from ridegrid.llm.quality import judge_quality
from ridegrid.llm.repeats import remove_repeats
from ridegrid.llm.storage import stage
from ridegrid.sources.feeds import feed_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return judge_quality(docs, lang_col="lang").where("quality.kept").select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of the whole row in ``_row``, as ids may be null or repeat."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, a null id last."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed, id_col="_row").select("_row", "component_id").distinct()
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("times"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "times")).alias("best")
    chosen = groups.join(rows, "_row").groupBy("component_id").agg(best).select("best._row", "best.times")
    kept = keyed.join(chosen, "_row")
    # only rows that occur more than once have to be brought together
    return kept.where("times = 1").unionByName(kept.where("times > 1").dropDuplicates(["_row"])).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too.

    A word of which a byte is removed goes as a whole. ``n_chars`` follows
    the new text. Documents with no word left are dropped.
    """
    cut = remove_repeats(_keyed(docs), id_col="_row")
    changed = F.col("repeats.n_removed") > 0
    text = F.when(changed, F.col("repeats.text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    return mix_sources(_keyed(docs), id_col="_row").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids that fill sequences of 2048; TOKENIZER_DIR names the tokenizer's folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(feed_path(sf_dir, "documents"))
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
