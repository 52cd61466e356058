"""From raw documents to a training mix: five stages, each reading what the one before has written.

    python corpus_pipeline.py DATA_FOLDER

runs them over ``documents.parquet`` in that folder; ``labels`` and ``benchmark`` lie beside it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontamination, jobs, mixing, repeats, simhash, toxicity
from carelake.llm.columns import written
from carelake.session import build_session
from carelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").where(~jobs.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked by two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that an earlier one has."""
    return repeats.cut_repeats(docs, length=100)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: documents repeated or thinned until each source has its share."""
    return mixing.mix(docs)


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeats", cut_repeats),
    ("drop contaminated", drop_contaminated),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs


if __name__ == "__main__":
    print(run(build_session(), sys.argv[1]).count())
