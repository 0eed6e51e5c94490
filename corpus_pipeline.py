"""Prepare a training corpus: drop bad documents and near copies, take out benchmark
passages, replace personal identifiers, and mix the sources.

Each stage takes the session, the documents so far and the folder of tables, and
returns the documents it keeps.  ``run`` stores the result of each stage and
starts the next one from the stored files.

Set ``spark.feedlens.pseudonym.secret`` in the session to a long random key.
Without it a published key is used, and anyone can undo the pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.decontamination import without_leaks
from feedlens.llm.mixing import mixed_documents
from feedlens.llm.pseudonyms import pseudonymise
from feedlens.llm.quality import judge
from feedlens.llm.similarity_join import similar_documents
from feedlens.llm.storage import stored
from feedlens.sources.tables import read_table

KEY_SETTING = "spark.feedlens.pseudonym.secret"  # settings with "secret" in their name are hidden in Spark's logs
PUBLISHED_KEY = "replace this key in production"


def _without(docs: DataFrame, dropped: DataFrame, purpose: str) -> DataFrame:
    """The documents whose doc_id is not in ``dropped``, which is stored first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id").distinct(), purpose), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers."""
    return _without(docs, judge(docs).where("NOT kept"), "rejected-documents")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group linked by 80 percent of their five-word shingles."""
    return _without(docs, similar_documents(docs, width=5, percent=80).where("component_id != doc_id"), "near-copies")


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal identifiers replaced under the session's key."""
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, PUBLISHED_KEY))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources, each document once per epoch."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("personal identifiers", private_documents),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
