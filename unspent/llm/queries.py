"""The operators applied to whole tables, as jobs of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.llm import (
    alignment,
    byte_bpe,
    fingerprints,
    language,
    licenses,
    near_vectors,
    packing,
    quality,
    ranked_search,
    sharding,
    simhash,
    top_k,
)
from unspent.sources.checkpoints import ensure_checkpoint_folder

SHARDS = 40
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
GOOD_FROM = 0.7
SHINGLE_WORDS, SIMHASH_BITS = 3, 3
SEQUENCE_TOKENS = 2048
QUERY_EVERY = 100
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; operators that iterate need the session's checkpoint folder."""
    ensure_checkpoint_folder(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept out of learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a shuffle over 40 shards whose row counts are at most one apart.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; a NULL text has no bytes.
    """
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.shuffled_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Languages learned from the labelled documents outside the held-out fold."""
    learn = docs.where(~in_fold(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT))
    return language.fit(learn.select("doc_id", F.col("lang").alias("label")), docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = table(spark, data_dir, "documents")
    found = language.identified(language_model(docs), F.col("text"))
    return docs.select("doc_id", in_fold(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"
    )


def quality_model(labels: DataFrame, docs: DataFrame) -> quality.QualityModel:
    """Quality learned from the labelled documents outside the held-out fold."""
    learn = labels.where(~in_fold(QUALITY_FOLDS, QUALITY_HELD_OUT))
    return quality.fit(learn.select("doc_id", F.col("quality").alias("label")), docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, from its text alone."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(table(spark, data_dir, "labels"), docs)
    return docs.select(
        "doc_id", in_fold(QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), quality.scored(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    docs = table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(docs, "doc_id", "text", SHINGLE_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents")
    tokens = docs.select("doc_id", byte_bpe.round_trip(spark, byte_bpe.read_vocabulary(), F.col("text")).alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 2,048 tokens."""
    tokens = packing.token_ids(docs.sparkSession, packing.read_tokenizer(), F.col("text"))
    pieces = packing.cut(docs.select("doc_id", tokens.alias("ids")), "doc_id", "ids", SEQUENCE_TOKENS)
    stored = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return packing.packed(stored, "doc_id", "length", SEQUENCE_TOKENS)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packed_documents(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licences named in every document."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", licenses.scanned(F.col("text"), LICENSE_PHRASES).alias("found")).select("doc_id", "found.*")
    named = lambda column: F.array_distinct(F.transform(column, lambda m: m["label"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    starts = F.transform("phrases", lambda m: m["start"])
    score = F.array_max(F.transform(F.concat("phrases", "licenses"), lambda m: m["score"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named("phrases")).alias("base_labels"),
        joined(F.array_union(named("phrases"), named("licenses"))).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, in 1/1024 steps."""
    rows = table(spark, data_dir, "embeddings").where(top_k.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    best = top_k.top_inner_products(rows.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % QUERY_EVERY == 0)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors whose cosine is 0.9 or more; one of each group is kept."""
    rows = table(spark, data_dir, "embeddings")
    vector = F.when(top_k.usable(F.col("embedding")), F.col("embedding").cast("array<double>"))
    groups = near_vectors.near_groups(rows.select(F.col("vec_id").alias("id"), vector.alias("vector")))
    return groups.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.aligned(table(spark, data_dir, "documents"), alignment.read_tokenizers())


def document_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they and the next texts are.

    ``versions`` has (doc_id, text, edited, following).
    """
    found = versions.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *[fingerprints.fingerprinted(F.col(c)).alias(c) for c in ("text", "edited", "following")],
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("text")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("following")).alias("near_next"),
    )


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    items = table(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = ranked_search.ranked(items, table(spark, data_dir, "documents"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
