"""The operators of this package over a folder of tables, one job each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm import (decontaminate, filter_audit, hard_negatives, inner_products, language, mixture, near_copies,
                            personal_data, pieces, repeated_text, token_archive, toxicity)
from minutebook.llm.storage import open_table

#: The training mix: levels from the root, and the weights of what doesn't weigh 1.
MIX_LEVELS = {"domain": "if(char_length(text) >= 2000, 'long', 'short')", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {("long",): 3.0, ("short",): 2.0, **{(x, "en"): 3.0 for x in ("long", "short")}}

#: A third of all documents is kept out of training, to measure on.
HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"
LEARNT_FROM = f"NOT ({HELD_OUT})"


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their 4-word shingles."""
    return near_copies.near_copy_components(open_table(spark, folder, "documents"), 4, 85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word windows of benchmark items."""
    found = decontaminate.find_benchmark_text(open_table(spark, folder, "documents"),
                                              open_table(spark, folder, "benchmark"), 10)
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    left = repeated_text.remove_repeated_text(open_table(spark, folder, "documents"), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.coalesce(F.sha2("kept", 256), "digest").alias("kept_sha256"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the 5 closest positives of every 50th
    vector, at 8-bit precision."""
    # floor() turns NaN and infinity into whole numbers.
    vectors = inner_products.finite(embeddings, "embedding").select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector, at 8-bit precision."""
    # floor() turns NaN and infinity into whole numbers.
    vectors = inner_products.finite(open_table(spark, folder, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return inner_products.largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus's tokens, mixed to the target weights."""
    mixed = mixture.mix_sources(open_table(spark, folder, "documents"), MIX_LEVELS, MIX_WEIGHTS, share=0.5)
    return mixed.select("doc_id", *(F.expr(x).alias(n) for n, x in MIX_LEVELS.items()),
                        F.ceil(F.octet_length("text") / 4).alias("tokens"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, written to an archive and read back."""
    return token_archive.archive_and_check(open_table(spark, folder, "documents"), token_archive.default_tokenizer())


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids, and the texts that these give."""
    coded = pieces.encode_and_decode(open_table(spark, folder, "documents"), pieces.default_model())
    listed = F.array_join(F.transform("ids", lambda x: x.cast("string")), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each order that they can run in."""
    return filter_audit.audit_filters(spark, f"{folder.rstrip('/')}/documents.parquet", open_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    documents = open_table(spark, folder, "documents")
    index = toxicity.learn(documents, open_table(spark, folder, "labels").where(LEARNT_FROM))
    return toxicity.score_toxicity(documents, index).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    documents = open_table(spark, folder, "documents")
    found = language.identify_languages(documents, language.learn(documents.where(LEARNT_FROM)))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, cards and phones."""
    documents = open_table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.learn(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [number_of(k) for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
