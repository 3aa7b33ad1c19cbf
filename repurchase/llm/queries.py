"""Queries that run each operator on a full table in a corpus folder. Large outputs are reduced to counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.llm import packing, passages, piece_codec, secret_scan
from repurchase.llm.corpus import Corpus, get_vocabulary_path
from repurchase.llm.curve_search import CurveSearch
from repurchase.llm.jaccard import JaccardJoin
from repurchase.llm.language import train_language_model
from repurchase.llm.markov import RandomnessModel
from repurchase.llm.pivots import PivotIndex
from repurchase.llm.sampling import in_fold
from repurchase.llm.toxicity import ToxicityModel, sample_labelled_texts
from repurchase.llm.warc_reader import read_archives, resolve_revisits
from repurchase.llm.warc_writer import write_archives
from repurchase.session import repartition_small_scan
from repurchase.storage import materialize, create_scratch_dir


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(
        _read_texts(spark, folder),
        get_vocabulary_path("byte_bpe_50k.json"),
        keep_ids=False,
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return piece_codec.round_trip(
        _read_texts(spark, folder), get_vocabulary_path("piece_bpe_32k.model")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return removal counts and a digest of the remaining bytes."""
    return passages.remove_duplicate_passages(
        Corpus(spark, folder).documents().select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component, linking documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return (
        JaccardJoin()
        .groups(Corpus(spark, folder).documents())
        .select("doc_id", "n_shingles", "component_id")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record metadata and full payload size and digest."""
    archive_dir = create_scratch_dir(spark, "warc")
    write_archives(Corpus(spark, folder).pages(), archive_dir)
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_cols)
    records = records.select(
        "page_id", *payload_cols, "record_type", "record_id", "refers_to_record"
    )
    resolved = resolve_revisits(materialize(records, "records"), *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of the pattern matches, plus all detected spans.

    A pattern's span covers its full match, so an assignment's span runs from the name to the end of the value.
    """
    docs = Corpus(spark, folder).documents()
    model = RandomnessModel.fit(secret_scan.build_labelled_samples(docs))
    scanned = secret_scan.find_secrets(docs, model, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, flagging 0.7 or higher. A third of the documents is held out from training."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = ToxicityModel.fit(
        sample_labelled_texts(corpus.documents(), corpus.labels().filter(~held_out))
    )
    return model.score(_read_texts(spark, folder)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its component, and whether it is kept."""
    components = PivotIndex().near_duplicates(Corpus(spark, folder).embeddings())
    return components.select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train_language_model(Corpus(spark, folder).documents().filter(~held_out))
    predictions = model.identify(_read_texts(spark, folder))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    embeddings = Corpus(spark, folder).embeddings()
    return CurveSearch().nearest(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        Corpus(spark, folder).documents().select("doc_id", "text")
    )
