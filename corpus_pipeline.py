"""From raw documents to training tokens.

Poor documents go, one of each group of near copies stays, personal data is
masked, the languages are brought to their target weights, and what is left is
tokenised.  Each stage is written before the next one reads it, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationframe.llm.bpe import tokenise_documents
from stationframe.llm.mixing import mix_documents
from stationframe.llm.ngram_join import keep_one_of_each
from stationframe.llm.pii import mask_personal_data
from stationframe.llm.quality_rules import drop_poor_documents
from stationframe.llm.tables import Workspace

STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("language mix", mix_documents),
    ("tokens", tokenise_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised training documents made from ``documents`` under ``sf_dir``."""
    work = Workspace(spark, "corpus_pipeline")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = work.save(stage(spark, documents, sf_dir))
    return documents
