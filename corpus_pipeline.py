"""Prepares a corpus for training, stage by stage: from raw documents to packed sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm import mixing, packing, repeats, shingles, toxicity
from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learned from all labels calls toxic. Null and empty texts stay."""
    lexicon = toxicity.learn_lexicon(toxicity.bounded_labels(read_table(spark, folder, "labels"), docs))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap in at least 80 percent.

    Null texts and those without words are in no group, so they stay.
    """
    return docs.join(shingles.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 50 bytes or more out of all documents but the first that holds them.

    Rows stay, even when nothing of their text is left; ``n_chars`` follows the text. Half a
    character at the edge of a cut is dropped.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = repeats.remove_repeats(docs, carry=(others, F.col("text").isNull().alias("missing")))
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    cut = F.coalesce(whole, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    rows = found.select("carried.row", F.when(~F.col("carried.missing"), cut).alias("text"), "n_removed")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
    new = {"text": F.col("text"), "n_chars": F.coalesce(n_chars, F.col("row")["n_chars"]) if "n_chars" in docs.columns else None}
    return rows.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out low-quality documents until they hold at most 5 percent of the words; keep the others.

    Null and empty texts hold no words and are judged like any other by how they are written.
    """
    mixed = mixing.mix_by_quality(docs, read_table(spark, folder, "labels"))
    return docs.join(mixed.where("copies > 0").select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and return it as sequences of at most 4096 token ids.

    Null and empty texts add their end mark only.
    """
    return packing.packed_sequences(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        at = job_dir(spark, f"corpus_pipeline/{name.replace(' ', '_')}", unique=True)
        stage(spark, docs, folder).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
