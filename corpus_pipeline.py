"""Training corpus pipeline: language identification, cleaning, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns. Nulls and edge cases are handled as documented by the operators in
``gridbook.llm``, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.boilerplate import remove_boilerplate
from gridbook.llm.frames import column
from gridbook.llm.jaccard import drop_near_duplicates
from gridbook.llm.language import identify_language, is_identified, train_language_model
from gridbook.llm.mixing import mix_sources, word_count
from gridbook.llm.pieces import encode_pieces
from gridbook.llm.queries import MIN_SITES, MIX, PIECE_MODEL
from gridbook.llm.vocabulary import resolve_vocabulary_path
from gridbook.sources.tables import read_table
from gridbook.workspace import new_folder, stage


def _pack_extra_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``required_columns`` and pack the rest into a struct so that operator output cannot overwrite them."""
    extra_columns = [
        column(name) for name in docs.columns if name not in required_columns
    ]
    return docs.select(*required_columns, F.struct(*extra_columns).alias("others"))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_pack_extra_columns``, restoring the columns of ``docs`` in their original order."""
    packed = df.schema["others"].dataType.names
    return df.select(
        *(
            F.col("others")[name].alias(name) if name in packed else name
            for name in docs.columns
        )
    )


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not clearly match one of the corpus's labelled languages."""
    identified = identify_language(
        _pack_extra_columns(docs, "text"), train_language_model(docs)
    )
    return _restore_columns(identified.where(is_identified()), docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that become blank as a result."""
    cleaned = remove_boilerplate(_pack_extra_columns(docs, "text", "source"), MIN_SITES)
    filtered = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _restore_columns(filtered, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones."""
    return _restore_columns(
        mix_sources(
            _pack_extra_columns(docs, "doc_id", "text", "source"),
            word_count(F.col("text")),
            **MIX
        ),
        docs,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids."""
    return encode_pieces(docs, resolve_vocabulary_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes Parquet to a new directory in the shared folder. That directory is deleted once the next
    stage has written its output, so at most two copies of the corpus are staged at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, transform in STAGES:
        folder = new_folder(spark, name)
        docs = stage(transform(spark, docs, sf_dir), folder)
        folder.remove_at_exit()
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
