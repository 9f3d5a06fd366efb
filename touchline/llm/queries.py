"""One function per operator that applies it to the tables under a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import archives, credentials, decontamination, mixing, neighbours, page_text, quality, sharding, similarity, toxicity
from touchline.llm.storage import read_table, shared_folder


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages without repeated payloads, then list the records read back."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    archives.write_archive(read_table(spark, root, "pages"), path)
    records = archives.read_archive(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items that leaked."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read_table(spark, root, "benchmark"))
    return decontamination.summarise_passages(found).select(
        "doc_id",
        F.col("word_count").alias("n_words"),
        F.col("hit_words").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )


def text_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts and places of the credentials in its text."""
    found = credentials.find_secrets(read_table(spark, root, "documents"))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    known = F.filter("spans", lambda s: s["kind"].isin(*credentials.KNOWN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.KNOWN),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words the weighted mix of sources takes."""
    taken, _ = mixing.mix_sources(read_table(spark, root, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with equal row counts and equal texts together."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def learnable(labels: DataFrame, parts: int, held_out: int) -> tuple[DataFrame, Column]:
    """Labels to learn from, and the condition for ids whose labels are held out."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out
    return labels.where(~part), part


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out of the fit."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels, held_out = learnable(read_table(spark, root, "labels"), 4, 2)
    score = quality.quality_score(F.col("text"), quality.fit_quality(documents, labels))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels is held out of the fit."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels, held_out = learnable(read_table(spark, root, "labels"), 3, 1)
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(documents, labels))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    texts = read_table(spark, root, "pages").select("page_id", "url", page_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of similar documents."""
    return similarity.similar_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors for every twentieth id."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
