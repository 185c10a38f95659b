"""Text analysis queries on ingested sections, with and without the lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingtone.models.topics import fit_topic_mixtures
from filingtone.models.word_vectors import suggest_lexicon_words
from filingtone.operators import lexicon, vocabulary
from filingtone.operators.peers import nearest_peers
from filingtone.operators.sections import current_sections
from filingtone.operators.tokens import (
    chunk_tokens,
    count_terms,
    join_tokens,
    score_readability,
    tokenize,
)
from filingtone.sources.tables import Tables


def _read_section_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Tables(spark, data_dir)["section_texts"].select(
        "section_id", *columns, "section_text"
    )


def _read_current_tokens(
    spark: SparkSession, data_dir: str, section_name: str | None = None
) -> DataFrame:
    sections = Tables(spark, data_dir)["section_texts"]
    if section_name is not None:
        sections = sections.filter(col("section_name") == section_name)
    return tokenize(current_sections(sections))


def _read_lexicon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon.category_flags(Tables(spark, data_dir)["tone_lexicon"])


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tokens used to score each ingested section."""
    return join_tokens(tokenize(_read_section_texts(spark, data_dir)), "clean_text")


def token_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ingested section into 512-token chunks for the tone models."""
    return join_tokens(
        chunk_tokens(tokenize(_read_section_texts(spark, data_dir))), "chunk_text"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's distinct tokens with their counts and lexicon flags."""
    return lexicon.flag_terms(
        count_terms(chunk_tokens(tokenize(_read_section_texts(spark, data_dir)))),
        _read_lexicon_flags(spark, data_dir),
    )


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chunk's matches per lexicon category, for studies that need no tone model."""
    return lexicon.category_hits(
        chunk_tokens(tokenize(_read_section_texts(spark, data_dir))),
        _read_lexicon_flags(spark, data_dir),
    )


def sentence_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Flesch reading ease and Gunning fog index per ingested section, using actual sentence boundaries."""
    return score_readability(_read_section_texts(spark, data_dir))


def dated_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares using the lexicon as of each filing year, to avoid look-ahead bias."""
    tokenized = tokenize(_read_section_texts(spark, data_dir, "filing_date"))
    return lexicon.point_in_time_scores(
        tokenized, Tables(spark, data_dir)["tone_lexicon"]
    )


def negated_positive_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's net tone, excluding negated positive words such as "not profitable"."""
    return lexicon.negation_aware_tone(
        _read_section_texts(spark, data_dir), _read_lexicon_flags(spark, data_dir)
    )


def weighted_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weighted category scores for the current sections."""
    return lexicon.tfidf_scores(
        _read_current_tokens(spark, data_dir), _read_lexicon_flags(spark, data_dir)
    )


def top_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per lexicon category and filing year."""
    return lexicon.top_words(
        _read_current_tokens(spark, data_dir), _read_lexicon_flags(spark, data_dir)
    )


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics per token in the current sections, to find common words missing from the lexicon."""
    return vocabulary.build_vocabulary(
        _read_current_tokens(spark, data_dir), _read_lexicon_flags(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per year and section, per year, and overall."""
    return vocabulary.vocabulary_sizes(_read_current_tokens(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams per section name, as candidates for a phrase lexicon."""
    return vocabulary.frequent_pairs(_read_current_tokens(spark, data_dir))


def distress_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that use a distress phrase such as "going concern", and flag each company's first use."""
    return vocabulary.phrase_mentions(_read_current_tokens(spark, data_dir))


def section_text_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each section's text changed since the company's previous report."""
    return vocabulary.text_changes(_read_current_tokens(spark, data_dir))


def text_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business description's five nearest neighbours among other companies in the same year."""
    return nearest_peers(_read_current_tokens(spark, data_dir, "item1"))


def risk_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model on the risk factor sections and return each report's topic distribution."""
    return fit_topic_mixtures(
        _read_current_tokens(spark, data_dir, "item1a").drop("section_name")
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new words for each lexicon category by embedding similarity to its existing words."""
    return suggest_lexicon_words(
        _read_current_tokens(spark, data_dir), _read_lexicon_flags(spark, data_dir)
    )
