"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from filingtone.llm.anchors import spanning_links
from filingtone.llm.documents import select_id_and_text, filter_documents
from filingtone.operators.components import component_roots
from filingtone.operators.joins import lookup_join
from filingtone.workspace import materialize_table

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` (XXH64) for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Fingerprints within Hamming distance ``max_distance``
    are linked; ``component_id`` is the smallest document id in the connected component, and that document is kept.
    Fingerprints are deduplicated before the search, so each is searched only once.

    A text shorter than ``shingle_words`` words forms one shingle. A null or blank text has fingerprint zero and is
    linked like any other. Long texts are not truncated. Duplicate rows get the same result. ``component_id`` is null
    only if all ids in the component are null. Extra columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word.")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hash_cols = compute_fingerprints("text").alias("fingerprint"), xxhash64(
        "text"
    ).alias("text_hash")
    hashed_docs = materialize_table(
        select_id_and_text(docs, id_col, text_col).select("doc_id", *hash_cols)
    )
    distinct_fingerprints = materialize_table(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    roots = component_roots(
        spanning_links(distinct_fingerprints, max_distance), "a", "b"
    ).toDF("fingerprint", "root")
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    labelled_docs = lookup_join(hashed_docs, components, ["fingerprint"], "left")
    return labelled_docs.select(
        "doc_id", "fingerprint", "component_id", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Return the row of ``docs`` with the smallest id in each ``find_near_duplicates`` component, unchanged."""
    return filter_documents(
        docs,
        find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options),
        id_col,
        text_col,
    )
