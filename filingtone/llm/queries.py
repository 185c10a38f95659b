"""Queries that run each operator over the full tables in a data directory, reducing long outputs to digests.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from filingtone.llm.alignment.corpus import align_tokenizers
from filingtone.llm.chat import format_conversations
from filingtone.llm.class_model import ClassModel
from filingtone.llm.decontamination import Decontaminator
from filingtone.llm.exact_dedup import find_exact_duplicates
from filingtone.llm.pieces import PieceTokenizer
from filingtone.llm.pii.detector import PiiDetector
from filingtone.llm.quality import classifier as quality
from filingtone.llm.search.index import LexicalIndex
from filingtone.llm.simhash import find_near_duplicates
from filingtone.llm.substring_dedup import remove_duplicate_substrings
from filingtone.llm.toxicity import THRESHOLD, ToxicityModel
from filingtone.llm.url_filter import Rule, classify_urls, extract_path
from filingtone.operators.joins import lookup_join
from filingtone.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_TEST_FOLD = 2
QUALITY_TEST_FOLD = 1
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _fold(n_folds: int) -> Column:
    """Assign each document to a fold based only on its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group. The largest id in each group is marked as kept."""
    return find_exact_duplicates(Tables(spark, data_dir)["documents"]).drop("text_hash")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    components = find_near_duplicates(
        Tables(spark, data_dir)["documents"], shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    Pages are unlabelled. A page whose last path segment is the id of a labelled document inherits that document's
    label, and is bad if the document is low quality or toxic.
    """
    tables = Tables(spark, data_dir)
    labels = (
        tables["labels"]
        .groupBy("doc_id")
        .agg(F.max(expr("greatest(quality = 0, toxic = 1)")).alias("bad"))
    )
    url_doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(?:\.html?|/)?\z", 1
    ).try_cast("long")
    pages = tables["pages"].select("page_id", "url", url_doc_id.alias("doc_id"))
    return classify_urls(lookup_join(pages, labels, ["doc_id"], "left"), URL_RULES)


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping duplicates and prefixes of longer ones."""
    return format_conversations(Tables(spark, data_dir)["conversations"])


def toxicity_model(tables: Tables) -> ToxicityModel:
    """Train the toxicity model on a data directory's labels, holding out one of four folds."""
    return ToxicityModel.fit(
        tables["documents"], tables["labels"].filter(_fold(4) != TOXICITY_TEST_FOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    tables = Tables(spark, data_dir)
    held_out = _fold(4).eqNullSafe(TOXICITY_TEST_FOLD).alias("held_out")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return (
        toxicity_model(tables)
        .score(tables["documents"])
        .select("doc_id", held_out, "score", predicted)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the number of words covered by benchmark 10-grams and the matching benchmark items."""
    tables = Tables(spark, data_dir)
    report = Decontaminator(tables["benchmark"], window_words=10).report(
        tables["documents"]
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids, between the BOS and EOS ids, and of the decoded text."""
    decoded = PieceTokenizer(PIECE_MODEL).encode(
        Tables(spark, data_dir)["documents"], packed=True, with_decoded=True
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a class trigram model fit on 90% of the corpus."""
    docs = Tables(spark, data_dir)["documents"]
    held_out = _fold(10).eqNullSafe(0)
    model = ClassModel.fit(docs.filter(~held_out))
    scores = model.score_training_texts(added_count=0.1).union(
        model.score(docs.filter(held_out), added_count=0.1)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, and all spans including model-detected ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = Tables(spark, data_dir)["documents"]
    strict_spans = F.filter("spans", lambda span: span.strict)
    counts = map(count_matches, ("email", "ip", "card", "phone"))
    span_cols = sha2(format_spans(strict_spans), 256).alias(
        "base_sha256"
    ), format_spans(col("spans")).alias("spans")
    return PiiDetector.bootstrap(docs).find(docs).select("doc_id", *counts, *span_cols)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in a document with a smaller id; summarize removed and kept text."""
    return remove_duplicate_substrings(
        Tables(spark, data_dir)["documents"], min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained with one of three folds held out."""
    tables = Tables(spark, data_dir)
    held_out = _fold(3).eqNullSafe(QUALITY_TEST_FOLD)
    model = quality.QualityModel.fit(
        tables["documents"], tables["labels"].filter(~held_out)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return model.score(tables["documents"]).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's alignment of byte-level and SentencePiece tokens, with a digest of the aligned groups."""
    alignment = align_tokenizers(
        Tables(spark, data_dir)["documents"], BYTE_TOKENIZER, PIECE_MODEL
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return (
        alignment.documents(as_text=True)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    tables = Tables(spark, data_dir)
    return LexicalIndex.build(tables["documents"]).search(tables["benchmark"], k=10)
