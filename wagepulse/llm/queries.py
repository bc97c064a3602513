"""The corpus operators applied to whole tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagepulse.llm.clustering import cluster_vectors
from wagepulse.llm.exact_search import exact_top_k
from wagepulse.llm.licences import find_licences
from wagepulse.llm.manifest import field_digest, manifest
from wagepulse.llm.mixing import mix_sources
from wagepulse.llm.near_copies import near_copy_groups
from wagepulse.llm.neighbour_search import nearest_vectors
from wagepulse.llm.overlap_join import overlap_groups
from wagepulse.llm.pieces import encode_and_decode, load_pieces
from wagepulse.llm.quality import score_quality
from wagepulse.llm.repeated_passages import remove_repeated_passages
from wagepulse.llm.secrets import secret_spans
from wagepulse.llm.token_counts import token_count


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as SentencePiece IDs, and the text decoded from them."""
    pieces = encode_and_decode(F.col("text"), load_pieces())
    encoded = _table(spark, folder, "documents").select("doc_id", pieces.alias("pieces"))
    return encoded.select("doc_id", F.size("pieces.piece_ids").alias("n_pieces"), "pieces.piece_ids", "pieces.decoded")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, where they are, and a digest of the common kinds."""
    common = ("assign", "access", "hex")
    found = _table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*common))
    return found.select("doc_id", *map(count, common), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes that brings every source near its target."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth, by inner product of integer components."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) <> double('infinity'))"
    vectors = _table(spark, folder, "embeddings").where(finite)
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return exact_top_k(whole, "vec_id % 100 = 0", 10)


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, "vec_id % 20 = 0", 20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that notices in each document name."""
    return find_licences(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, by shared word pairs, and the one document of it to keep."""
    return near_copy_groups(_table(spark, folder, "documents"), run=2)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of longest-match tokens of every document."""
    return _table(spark, folder, "documents").select("doc_id", token_count(F.col("text"), load_pieces().ids).alias("n_tokens"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A hash tree over all documents by source, and whether a fifth of them, sent in lower case, still verify."""

    def leaf(text: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    sent = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf(F.translate("text", letters, letters.lower())))
    proved = manifest(_table(spark, folder, "documents"), F.col("source"), leaf(F.col("text")), sent)
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the 64-dimensional vectors, with how far each vector, cluster and the whole table are off."""
    finite = "size(embedding) = 64 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) <> double('infinity'))"
    vectors = _table(spark, folder, "embeddings").where(finite)
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    clusters = cluster_vectors(whole, k=8, rounds=10, seed=3)
    inertia = clusters.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.join(inertia, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among those that share four fifths of their five-word runs."""
    return overlap_groups(_table(spark, folder, "documents"))
