"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Filter stages preserve the input schema and never modify rows. All stages treat null text as empty,
process long texts without truncation, and return an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import tempfile
import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from filingtone.llm.decontamination import Decontaminator
from filingtone.llm.exact_dedup import drop_exact_duplicates
from filingtone.llm.pieces import PieceTokenizer
from filingtone.llm.queries import PIECE_MODEL, toxicity_model
from filingtone.llm.simhash import drop_near_duplicates
from filingtone.session import build_session
from filingtone.sources.tables import Tables
from filingtone.workspace import set_local_checkpoint_fallback, materialize_table

# Keep blocks small: encoding runs last, while executors still hold memory from earlier stages.
ENCODING_BLOCK_BYTES = 8 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.3. Only the text is checked, so duplicates and null IDs may remain."""
    return toxicity_model(Tables(spark, sf_dir)).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash connected component, keeping a single row with the smallest ID (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item, regardless of ID."""
    return Decontaminator(
        Tables(spark, sf_dir)["benchmark"], window_words=10
    ).drop_contaminated(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit), and hashes of the IDs and decoded text."""
    encoded_df = PieceTokenizer(PIECE_MODEL).encode(
        docs, packed=True, with_decoded=True, block_bytes=ENCODING_BLOCK_BYTES
    )
    digests = {"ids_sha256": sha2("ids", 256), "decoded_sha256": sha2("decoded", 256)}
    return encoded_df.withColumns(digests).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a data folder's documents into token ids."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    set_local_checkpoint_fallback(f"{tempfile.gettempdir()}/corpus-{uuid.uuid4().hex}")
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
