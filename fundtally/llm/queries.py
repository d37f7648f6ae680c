"""Predefined reports that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). Reports return digests instead of long texts and id lists.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from fundtally.llm import (
    bpe,
    exact_dedup,
    mixing,
    pii,
    quality_rules,
    substring_dedup,
    warc,
)
from fundtally.llm.jaccard_join import JaccardJoin
from fundtally.llm.labelled import Sample, draw_sample, held_out
from fundtally.llm.quality_classifier import ByteNetwork, score_quality
from fundtally.llm.toxicity import ToxicityModel, score_toxicity
from fundtally.workspace import new_scratch_folder

MIXTURE = mixing.Mixture(mixing.weight_round_robin(1, 2, 3), share=1.0, max_repeats=3)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_sample(spark: SparkSession, data_dir: str, label: str) -> Sample:
    """Sample documents outside the 20% holdout set, labelled by the given ``labels`` column."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    labels = labels.select("doc_id", col(label).alias("label"))
    return draw_sample(read_table(spark, data_dir, "documents"), labels)


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the BPE ranks from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-grams seen in earlier documents."""
    deduped = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    text_digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", text_digest)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_check(docs, vocabulary(tokenizer_dir)).drop("token_ids")


def encode_and_check(docs: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Encode and decode each row's text, returning digests for round-trip verification.

    The columns are ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.
    The digests are computed over the space-separated decimal token ids and the decoded bytes.
    """
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    duplicates = exact_dedup.find_duplicate_texts(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for kinds marked ``certain``."""
    certain_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back their metadata."""
    archive_dir = new_scratch_folder(spark, "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 1, 2 and 3."""
    plan = MIXTURE.plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a grammar model to the labels and predict each document's probability of being toxic."""
    model = ToxicityModel().fit(load_training_sample(spark, data_dir, "toxic"))
    return _to_predictions(
        score_toxicity(read_table(spark, data_dir, "documents"), model), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a byte-level CNN to the labels and predict each document's probability of being good."""
    network = ByteNetwork.fit(load_training_sample(spark, data_dir, "quality"))
    return _to_predictions(
        score_quality(read_table(spark, data_dir, "documents"), network), GOOD_FROM
    )


def _to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out().alias("held_out"), "score", predicted)
