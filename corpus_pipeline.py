"""Training corpus pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fundtally.llm import exact_dedup, queries, toxicity
from fundtally.llm.jaccard_join import JaccardJoin
from fundtally.workspace import LoopTable, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labeled sample in ``sf_dir`` and drop the rows it flags."""
    model = toxicity.ToxicityModel().fit(
        queries.load_training_sample(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model, queries.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per text: the one with the largest id."""
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus rows with no id or no words."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. Each document keeps its id and appears up to three times."""
    return queries.MIXTURE.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and hashes of the ids and decoded text."""
    return queries.encode_and_check(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    stage_checkpoint = LoopTable()
    for _, stage in STAGES:
        with temporary_tables():
            docs = stage_checkpoint.save(stage(spark, docs, sf_dir))
    return docs
