"""The text operators as queries over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    bpe,
    collocations,
    exact_dedup,
    fill_in_middle,
    html_text,
    licences,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    simhash,
    toxicity,
)
from paddock.llm.tables import new_folder, read_table
from paddock.llm.token_files import read_token_files, write_token_files


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return mixing.schedule(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "finish"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the known licences it carries."""
    return licences.licence_scan(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read each document's place and checksum back."""
    files = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode them, and return digests of both."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, 85 % alike."""
    return near_dedup.near_copies(read_table(spark, folder, "documents"), words=3, percent=85)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and the verdict of the quality rules."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of being junk, learned without labels."""
    return quality_model.score(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score; a quarter of all ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    lexicon = toxicity.learn(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def middles_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: digests of that text and of the one restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near fingerprints."""
    return simhash.near_copies(read_table(spark, folder, "documents"))
