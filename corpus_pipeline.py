"""From raw documents to training sequences: filter, deduplicate, hide personal data, pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept, and the folder of the input tables (for the labels).  All but the last
return the columns of ``documents``.  ``run`` writes the result of every step to the
shared checkpoint folder and reads it again for the next one, so a lost executor never
costs more than one step.

Rows are told apart by ``doc_id`` and text, so an id that is missing or stands for several
texts loses none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.disclosure import with_personal_data
from tierline.llm.labels import free_name
from tierline.llm.ngram_join import ngram_links
from tierline.llm.packing import pack_documents
from tierline.llm.quality import with_quality
from tierline.llm.toxicity import with_toxicity
from tierline.workspace import new_dir

#: Score from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    score = free_name(docs, "quality_score")
    scored = with_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), out=score)
    return scored.where(F.col(score) >= GOOD).drop(score)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    score = free_name(docs, "toxicity_score")
    scored = with_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), out=score)
    return scored.where(F.col(score) < TOXIC).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near-equal ones."""
    row = free_name(docs, "row")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    marked = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest))
    copies = ngram_links(marked, row).where(F.col(row) != F.col("component_id")).select(row).distinct()
    # A row delivered twice is its own copy.
    return marked.join(copies, row, "left_anti").dropDuplicates([row]).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data, and terms that reveal it, replaced in their texts."""
    spans, clean = free_name(docs, "spans"), free_name(docs, "sanitised")
    found = with_personal_data(docs, spans_out=spans, text_out=clean)
    changed = found.withColumn("text", F.col(clean))
    if "n_chars" in docs.columns:
        length = F.when(F.size(spans) > 0, F.char_length(clean)).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, each with its token ids and its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
