"""The text operators applied to the tables of a folder.

Every function takes a session and the folder that holds the tables and returns
one digest row per input row (or pair, or piece); the operators themselves
return the full texts, spans and examples.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import chat, language, mixing, neardup, neighbours, packing, quality, repeats, sharding, warc
from ridegrid.llm.pages import extract_main_text
from ridegrid.llm.storage import new_folder
from ridegrid.sources.feeds import feed_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(folder, name))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, the base rule on length and repetition, and the verdict."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), lang_col="lang")
    base_failed = (F.col("quality.n_words") < 50) | (
        100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    return judged.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & F.col("quality.kept")).alias("kept"), "quality.failed_rules")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, in reading order."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    rows = plan.select(
        F.col("_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("positions")).alias("taken"), F.get("positions", F.lit(0)).alias("first_position"))
    return rows.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under the law of nearly equal bytes."""
    docs = _table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    return sharding.shard_documents(docs).select(
        "doc_id", "placement.size", "text_crc32", F.lit("bytes").alias("law"), "placement.shard",
        "placement.slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, text_col="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Conversations read back from their formatted examples, one digest row each.

    ``turns_sha256`` covers every role and text, ``loss_sha256`` the text under
    the loss masks, ``formatted_chars`` the length of all examples.
    """
    examples = chat.format_examples(turns)
    replies = examples.withColumn("reply", chat.read_replies(examples))
    read = replies.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(
            F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns_read = read.withColumn("turns", chat.read_turns(F.col("whole")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns_read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    ``tokenizer_dir`` holds the tokenizer files; by default TOKENIZER_DIR names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model that learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language.score_documents(docs, trains=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, by shingles of four words."""
    groups = neardup.near_duplicates(_table(spark, folder, "documents"), words_each=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                      F.sha2(F.col("repeats.kept"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every web page, read back from web archives written of them."""
    path = new_folder(spark, "page-archives")
    warc.write_archive(_table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path)
    whole = F.col("record_type") == "response"
    return records.select(
        F.regexp_extract("record_id", r"<urn:page:(\d+)>", 1).try_cast("long").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha1(F.col("payload").cast("binary"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").try_cast("long").alias("refers_to"))
