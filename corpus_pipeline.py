"""From raw documents to training tokens, in five stages.

Toxic documents go, then exact copies, then near copies; the sources are mixed
to target weights, and the mix is encoded. Each stage works on all rows that
the one before kept. Between stages the rows lie as Parquet in the session's
shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrail.llm.exact_dedup import exact_duplicates
from casetrail.llm.mixing import mix_sources, repeated
from casetrail.llm.piece_codec import encode_checked
from casetrail.llm.queries import TOXIC_SEVERITY, documents, piece_model
from casetrail.llm.simhash import near_duplicates
from casetrail.llm.toxicity import learn_severity, score_severity
from casetrail.plans.storage import cut_lineage, session_storage_root

#: The numbers of up to so many files are broadcast; beyond, the rows are shuffled to meet them.
BROADCAST_FILES = 100_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those whose expected severity counts as toxic. Null and empty texts stay."""
    model = learn_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return score_severity(rows, model).where(F.col("severity") < TOXIC_SEVERITY).select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """(key, text, row) of ``docs``, with a key of its own for each row, so that rows with equal or null ids can be told apart.

    The key follows from the file and the row's place in it, so it is the same
    however many tasks share a file. Rows that don't come straight from files are
    written down first.
    """
    row = F.struct(*docs.columns).alias("row")
    try:
        rows = docs.select(row, "text", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), "text", row))
    files = rows.select("file_path").distinct()
    files = cut_lineage(files.withColumn("file", F.row_number().over(Window.orderBy("file_path")).cast("bigint")))
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, "file_path").select((F.shiftleft("file", 40) + F.col("row_index")).alias("key"), "text", "row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the first. Null texts equal empty ones."""
    rows = _numbered(docs)
    kept = exact_duplicates(rows, id_column="key").where("kept").select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first. Texts without words are near copies of one another."""
    rows = _numbered(docs)
    kept = near_duplicates(rows, id_column="key").where("key = component_id").select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for. A source without words gives none."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    return repeated(mix_sources(rows)).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids, and whether these decode to the text. Each copy is cut in its own way.

    ``token_ids`` and ``lossless`` take the place of columns of the same name.
    """
    encoded = encode_checked(_numbered(docs), piece_model(), key_columns=["key"])
    own = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("token_ids", "lossless")]
    return encoded.select(*own, "token_ids", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training mix of the documents in ``sf_dir``."""
    folder = f"{session_storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
