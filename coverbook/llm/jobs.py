"""Ready-made jobs: each applies one operator, with production settings, to a whole corpus table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm.columns import text_bytes, text_or_empty
from coverbook.llm.corpus import Corpus
from coverbook.llm.embedding_dedup import group_similar_embeddings
from coverbook.llm.packing import pack_sequences, training_costs
from coverbook.llm.quality import fit_quality, grade_documents
from coverbook.llm.secret_scan import BASE_RULES, detect_secrets
from coverbook.llm.sentence_pieces import encode_documents, read_model
from coverbook.llm.sharding import assign_shards, assign_slots, build_uniform_layout
from coverbook.llm.simhash import group_by_simhash
from coverbook.llm.top_k import quantize, top_k_search
from coverbook.llm.toxicity import fit_toxicity, score_toxicity
from coverbook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

MIN_QUALITY_GRADE = 1
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, BIT_RADIUS = 3, 2
MIN_COSINE_SIMILARITY = 0.93
SHARD_COUNT = 24
# A stored record is an eight-byte id followed by the document text.
RECORD_HEADER_BYTES = 8
SEQUENCE_COSTS = training_costs([512, 1024, 2048, 4096, 8192])
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
QUANTIZATION_SCALE = 256
QUERY_ONE_IN = 50
NEIGHBOURS = 5
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document without exposing their values.

    ``spans`` lists every match as ``kind:start:end``. Matches of the base rules are also counted
    per kind, and their span list is hashed so that two scans can be compared.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return detect_secrets(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model, grade every document and flag those that meet the minimum grade."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    graded = grade_documents(
        docs, fit_quality(docs, corpus.labels()), MIN_QUALITY_GRADE
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would get if one shard were added.

    The placement strategy (``law``) is ``key``: it depends only on the id and the shard count.
    Size and checksum describe the stored record; null text counts as zero bytes.
    """
    text = text_bytes("text")
    docs = Corpus(spark, data_dir).documents()
    records = docs.select(
        "doc_id",
        (F.length(text).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    scaled_out = assign_shards(records, build_uniform_layout(SHARD_COUNT + 1))
    scaled_out = scaled_out.withColumns(
        {"grown_shard": F.col("shard"), "law": F.lit("key")}
    )
    sharded = assign_shards(scaled_out, build_uniform_layout(SHARD_COUNT))
    return assign_slots(sharded, SHARD_COUNT, ["doc_id"]).select(
        *records.columns, "law", "shard", "slot", "grown_shard", "region", "rack"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark one per group as kept."""
    return group_similar_embeddings(
        Corpus(spark, data_dir).embeddings(), MIN_COSINE_SIMILARITY, within="label"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, counting one token per word plus an end-of-document token."""
    n_tokens = F.regexp_count(text_or_empty("text"), F.lit(r"\S+")) + 1
    return pack_sequences(docs.withColumn("n_tokens", n_tokens), SEQUENCE_COSTS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan training sequences of 512 to 8192 tokens that cover every document."""
    return pack_documents(Corpus(spark, data_dir).documents())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter is held out of training for evaluation."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    held_out = F.crc32(text_bytes("doc_id")) % 4 == 2
    return score_toxicity(
        docs, fit_toxicity(docs, corpus.labels().where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    verdicts = filter_urls(
        Corpus(spark, data_dir).pages().select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(
        Corpus(spark, data_dir).documents(), SHINGLE_WORDS, BIT_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids and report whether the text round-trips.

    By default, the model is loaded from the ``TOKENIZER_DIR`` directory.
    """
    model = read_model(
        spark,
        model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE),
    )
    return encode_documents(Corpus(spark, data_dir).documents(), model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, find the top five other vectors by quantized inner product."""
    vectors = Corpus(spark, data_dir).embeddings()
    vectors = vectors.withColumn(
        "embedding", quantize(F.col("embedding"), QUANTIZATION_SCALE)
    )
    return top_k_search(
        vectors, vectors.where(F.col("vec_id") % QUERY_ONE_IN == 0), NEIGHBOURS
    )
