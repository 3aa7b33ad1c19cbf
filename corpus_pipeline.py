"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves the columns of `docs`, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.llm.corpus import Corpus, get_vocabulary_path
from repurchase.llm.jaccard import JaccardJoin
from repurchase.llm.language import has_letter, train_language_model
from repurchase.llm.markov import RandomnessModel
from repurchase.llm.packing import pack_documents
from repurchase.llm.passages import remove_duplicate_passages
from repurchase.llm.secret_scan import find_secrets, build_labelled_samples, masked
from repurchase.session import build_session, repartition_small_scan
from repurchase.storage import IntermediateTables, materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is in an ambiguous language. A null `lang` is allowed."""
    classified = train_language_model(docs).identify(
        _wrap_rows(repartition_small_scan(docs))
    )
    return classified.filter(has_letter(F.col("text")) & ~F.col("ambiguous")).select(
        "row.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest doc_id. Rows with no id or no words are never grouped."""
    return JaccardJoin().keep_one_of_each_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and drop documents that become blank. Other texts are unchanged."""
    has_removals = F.col("n_removed") > 0
    deduped = remove_duplicate_passages(_wrap_rows(docs, without_text=True)).filter(
        ~has_removals | F.col("kept_text").rlike(r"\S")
    )
    return _replace_text(
        deduped, F.when(F.col("text").isNotNull(), F.col("kept_text")), has_removals
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each detected secret. No rows are dropped, and null texts stay null."""
    scanned = find_secrets(
        _wrap_rows(docs), RandomnessModel.fit(build_labelled_samples(docs))
    )
    return _replace_text(
        scanned, masked(F.col("text"), F.col("secrets")), F.size("secrets") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return pack_documents(
        repartition_small_scan(docs), get_vocabulary_path("byte_bpe_50k.json")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a corpus folder's documents. Each result is written as Parquet and read by the next stage."""
    docs = Corpus(spark, sf_dir).documents()
    *cleaning_stages, (last_name, last_stage) = STAGES
    with IntermediateTables(spark, "pipeline") as intermediates:
        for name, stage in cleaning_stages:
            docs = intermediates.materialize(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _wrap_rows(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select doc_id, text and the full row as a struct, so operators cannot overwrite the original columns."""
    row = F.struct("*").withField("text", F.lit("")) if without_text else F.struct("*")
    return docs.select("doc_id", "text", row.alias("row"))


def _replace_text(wrapped: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Unwrap the rows with their text replaced, updating `n_chars` (if present) where the text changed."""
    rewritten = wrapped.select(
        "row", text.alias("text"), is_changed.alias("is_changed")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        row = row.withField(
            "n_chars",
            F.when(F.col("is_changed"), F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return rewritten.select(row.alias("row")).select("row.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("destination", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.destination)


if __name__ == "__main__":
    main()
