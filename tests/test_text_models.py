"""Tests for text sketches, similarity search and models, using exact results and held-out companies or words."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import Observation
from pyspark.sql.functions import count

from filingtone.layout import CATEGORIES
from filingtone.models.text_classifiers import (
    predict_industries,
    score_filings,
    train_distress_classifier,
)
from filingtone.models.topic_fit import (
    SECTION_PRIOR,
    WORD_PRIOR,
    fit_topics,
    topic_weights,
)
from filingtone.models.topics import fit_topic_mixtures
from filingtone.models.word_vectors import suggest_lexicon_words
from filingtone.operators import peers as peer_search
from filingtone.operators.peers import nearest_peers
from filingtone.operators.vocabulary import frequent_pairs, phrase_mentions
from filingtone.plans import prediction, text
from filingtone.plans.text_sql import CURRENT_PHRASES_SQL, CURRENT_TERMS_SQL
from tests.compare import (
    area_under_curve,
    assert_rows_equal,
    shuffle_write_bytes,
    sql_to_pandas,
)

DAY = date(2020, 1, 1)


@pytest.fixture
def corpus(table):
    """Return a factory that builds tokenized sections with the same filing date from (cik, tokens) pairs."""
    schema = "section_id long, cik string, accession_number string, filing_date date, section_name string"
    return lambda sections: table(
        f"{schema}, tokens array<string>",
        *(
            (i, str(cik), str(i), DAY, "item1", tokens)
            for i, (cik, tokens) in enumerate(sections)
        ),
    )


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    exact_pdf = sql_to_pandas(
        f"""SELECT year(filing_date) AS year, section_name, sum(n)::BIGINT AS n_tokens, count(DISTINCT token) AS size
            FROM ({CURRENT_TERMS_SQL}) GROUP BY ROLLUP (year, section_name)""",
        data_dir,
    )
    joined_pdf = (
        text.approx_vocabulary_size(spark, data_dir)
        .toPandas()
        .merge(exact_pdf, how="outer")
    )
    assert ((joined_pdf.vocabulary / joined_pdf["size"] - 1).abs() <= 0.05).all()
    expected_levels = np.select(
        [joined_pdf.year.isna(), joined_pdf.section_name.isna()],
        ["total", "year"],
        "year_section",
    )
    assert (joined_pdf.level == expected_levels).all()


def _assert_frequent_phrases(actual_rows, exact_counts: Counter, one_in: int) -> None:
    threshold = exact_counts.total() / one_in
    assert {phrase for phrase, n in exact_counts.items() if n >= threshold} <= {
        row.phrase for row in actual_rows
    }
    for row in actual_rows:
        assert row.total_pairs == exact_counts.total()
        assert (
            exact_counts[row.phrase] >= threshold / 2
            and abs(row.occurrences - exact_counts[row.phrase]) <= threshold / 2
        )


def test_frequent_phrases_are_within_error_bounds_on_sample_data(spark, data_dir):
    actual_rows = text.approx_frequent_phrases(spark, data_dir).collect()
    exact_pdf = sql_to_pandas(
        f"SELECT section_name, phrase FROM ({CURRENT_PHRASES_SQL})", data_dir
    )
    for name, phrases in exact_pdf.groupby("section_name").phrase:
        _assert_frequent_phrases(
            [row for row in actual_rows if row.section_name == name],
            Counter(phrases),
            1000,
        )


def test_frequent_phrases_are_retained_when_sketch_exceeds_capacity(corpus):
    rng = random.Random(1)
    texts = [[str(int(rng.paretovariate(0.4))) for _ in range(500)] for _ in range(60)]
    exact_counts = Counter(
        f"{a} {b}" for tokens in texts for a, b in zip(tokens, tokens[1:], strict=False)
    )
    assert len(exact_counts) > 3000
    _assert_frequent_phrases(
        frequent_pairs(corpus(enumerate(texts)), one_in=64).collect(), exact_counts, 64
    )


def test_phrase_mentions_handle_overlaps_and_stop_words(corpus):
    sections_df = corpus([(1, "loss loss loss ability continue losses".split())])
    mentions_df = phrase_mentions(
        sections_df, ["loss loss", "Ability to continue", "continue loss", "l.ss"]
    )
    assert_rows_equal(
        mentions_df.select("phrase", "mentions"),
        [("loss loss", 2), ("Ability to continue", 1)],
    )


def _check_peers_and_get_similarity_ratio(peers_pdf, sections_by_year) -> float:
    """Validate each peer pair and return the ratio of their total similarity to that of the exact top five."""
    exact_scores, top_k_total = {}, 0.0
    for sections in sections_by_year:
        doc_freq = Counter(token for _, _, tokens in sections for token in set(tokens))
        term_sets = [
            (i, cik, {t for t in tokens if 4 * doc_freq[t] <= len(sections)})
            for i, cik, tokens in sections
        ]
        for i, cik, a in term_sets:
            exact_scores[i] = {
                j: len(a & b) / (len(a) * len(b)) ** 0.5
                for j, peer_cik, b in term_sets
                if peer_cik != cik and a & b
            }
            top_k_total += sum(sorted(exact_scores[i].values())[-5:])
    assert not peers_pdf.duplicated(["section_id", "peer_id"]).any()
    for i, group in peers_pdf.sort_values("place").groupby("section_id"):
        assert (
            list(group.place) == [1, 2, 3, 4, 5][: len(group)]
            and group.similarity.is_monotonic_decreasing
        )
        assert list(group.similarity) == pytest.approx(
            [exact_scores[i][j] for j in group.peer_id]
        )
    return peers_pdf.similarity.sum() / top_k_total


def test_peers_approximate_exact_nearest_neighbors(spark, samples):
    sections_pdf = sql_to_pandas(
        f"""SELECT section_id, cik, list(token) AS tokens, year(filing_date) AS year
            FROM ({CURRENT_TERMS_SQL}) WHERE section_name = 'item1' GROUP BY ALL""",
        f"{samples}/sf0.1",
    )
    sections_by_year = [
        group.drop(columns="year").to_numpy()
        for _, group in sections_pdf.groupby("year")
    ]
    assert (
        _check_peers_and_get_similarity_ratio(
            text.text_peers(spark, f"{samples}/sf0.1").toPandas(), sections_by_year
        )
        >= 0.9
    )


def test_finds_peers_for_filer_with_many_duplicate_reports(corpus):
    rng = random.Random(2)
    texts = [
        [f"{cik % 8}-{word}" for word in rng.sample(range(60), 20)]
        for cik in range(240)
    ]
    sections = [*enumerate(texts), *[(0, texts[0])] * 60, (999, ["alone"])]
    peers_pdf = nearest_peers(corpus(sections)).toPandas()
    assert (
        _check_peers_and_get_similarity_ratio(
            peers_pdf, [[(i, *section) for i, section in enumerate(sections)]]
        )
        >= 0.9
    )
    assert len(peers_pdf) == 5 * 300


def test_peer_search_has_high_recall_at_scale_and_is_independent_of_partitioning(
    corpus, setting, many_tasks
):
    rng, n_companies = np.random.default_rng(8), 6000
    # Each company samples synthetic tokens from an industry, a sub-industry and a shared vocabulary.
    vocab_ranges = [
        ((cik % 8 * 100, 100, 15), (800 + cik % 80 * 30, 30, 8), (3200, 2000, 10))
        for cik in range(n_companies)
    ]
    term_matrix = np.zeros((n_companies, 5200), np.float32)
    for cik, company_ranges in enumerate(vocab_ranges):
        term_matrix[
            cik,
            np.concatenate(
                [offset + rng.integers(0, n, k) for offset, n, k in company_ranges]
            ),
        ] = 1
    sections_df = corpus(
        (cik, list(map(str, np.flatnonzero(row))))
        for cik, row in enumerate(term_matrix)
    )
    unit_vectors = term_matrix / np.linalg.norm(term_matrix, axis=1, keepdims=True)
    exact_top_k = np.sort(unit_vectors @ unit_vectors.T)[:, -6:-1]
    peers_pdf = nearest_peers(sections_df).toPandas()
    assert peers_pdf.similarity.sum() >= 0.85 * exact_top_k.sum()
    recall = (
        peers_pdf.similarity >= exact_top_k[peers_pdf.section_id, 0] - 1e-6
    ).sum() / exact_top_k.size
    assert recall >= 0.9

    subset_df = sections_df.where("section_id < 400")
    uncoalesced_rows = nearest_peers(subset_df).collect()
    setting("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert_rows_equal(nearest_peers(subset_df), uncoalesced_rows)


def test_peer_search_avoids_per_pair_term_shuffle_and_is_independent_of_block_size(
    spark, corpus, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(5)
    n_sections = 400
    n_terms = 500
    sections_df = corpus(
        (cik, list(map(str, rng.sample(range(10_000), n_terms))))
        for cik in range(n_sections)
    )
    bytes_before = shuffle_write_bytes(spark)
    baseline_rows = nearest_peers(sections_df, min_gain=1).collect()
    assert shuffle_write_bytes(spark) - bytes_before < 180 * n_sections * n_terms
    monkeypatch.setattr(peer_search, "TERMS_PER_BLOCK", 20 * n_terms)
    assert_rows_equal(nearest_peers(sections_df, min_gain=1), baseline_rows)


def test_topics_match_mllib_lda_with_less_shuffle(spark, corpus):
    rng = random.Random(10)
    texts = [
        [f"{cik % 3}-{rng.randrange(300)}" for _ in range(200)] for cik in range(400)
    ]
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=512)
    vectors_df = hashing_tf.transform(corpus(enumerate([[], *texts]))).coalesce(2)
    bytes_before = shuffle_write_bytes(spark)
    topic_counts = fit_topics(
        vectors_df, n_topics=3, n_features=512, iterations=8, seed=1
    )
    fit_shuffle_bytes = shuffle_write_bytes(spark) - bytes_before
    priors = {"docConcentration": [SECTION_PRIOR], "topicConcentration": WORD_PRIOR}
    mllib_model = (
        LDA(k=3, seed=1, maxIter=8, optimizer="em", **priors).fit(vectors_df).toLocal()
    )
    assert (
        3 * fit_shuffle_bytes
        < shuffle_write_bytes(spark) - bytes_before - fit_shuffle_bytes
    )
    assert np.allclose(
        topic_counts, mllib_model.topicsMatrix().toArray(), rtol=1e-3, atol=1e-3
    )
    weight_pairs = (
        mllib_model.transform(vectors_df)
        .select(topic_weights(spark, topic_counts), "topicDistribution")
        .collect()
    )
    assert all(
        np.allclose(actual, expected.toArray(), atol=1e-2)
        for actual, expected in weight_pairs
    )


def test_topic_model_recovers_topic_of_rare_words(corpus):
    rng = random.Random(9)
    rare_words = ["lithium", "cobalt", "anode", "cathode"]
    # Each of the 6,000 synthetic common words occurs in six sections; the rare words occur in only four.
    common_texts = [
        [f"{prefix}{word}" for word in range(3000)] for prefix in "ab" for _ in range(6)
    ]
    mixtures_pdf = fit_topic_mixtures(
        corpus(
            enumerate(
                [*common_texts, *(rng.choices(rare_words, k=2000) for _ in range(4))]
            )
        ),
        3,
        4,
    ).toPandas()
    rare_topic_pdf = mixtures_pdf[
        (mixtures_pdf.section_id >= len(common_texts)) & (mixtures_pdf.weight > 0.9)
    ]
    assert [set(words.split()) for words in rare_topic_pdf.top_words] == [
        set(rare_words)
    ] * 4


def test_every_sample_section_gets_mixture_of_distinct_topics(spark, data_dir):
    terms_pdf = sql_to_pandas(
        f"SELECT section_id, token FROM ({CURRENT_TERMS_SQL}) WHERE section_name = 'item1a'",
        data_dir,
    )
    mixtures_pdf = text.risk_topics(spark, data_dir).toPandas()
    weights = mixtures_pdf.groupby("section_id").weight
    assert weights.sum().to_dict() == pytest.approx(
        dict.fromkeys(terms_pdf.section_id, 1)
    )
    assert weights.max().median() > 0.3 and mixtures_pdf.top_words.nunique() == 10
    assert set(" ".join(mixtures_pdf.top_words).split()) <= set(terms_pdf.token)


def test_lexicon_suggestions_are_new_words_ranked_by_descending_similarity(
    spark, data_dir
):
    lexicon_words = sql_to_pandas(
        "SELECT lower(word) AS word FROM tone_lexicon", data_dir
    ).word
    candidate_words = set(sql_to_pandas(CURRENT_TERMS_SQL, data_dir).token) - set(
        lexicon_words
    )
    suggestions_pdf = (
        text.lexicon_expansion(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(suggestions_pdf.word) <= candidate_words and set(
        suggestions_pdf.category
    ) == set(CATEGORIES)
    for _, group in suggestions_pdf.groupby("category"):
        assert list(group.place) == list(range(1, 26))
        assert (
            group.similarity.is_monotonic_decreasing
            and group.similarity.between(0, 1).all()
        )


def test_single_occurrence_word_is_suggested_with_score_shrinkage(corpus, table):
    sections = [
        (1, ["feared", "loss", "badly"]),
        (2, ["feared", "fraud", "badly"]),
        (3, list("abcdefghijklmnop")),
    ]
    lexicon_df = table(
        "tone_lexicon",
        ("loss", *(int(category == "negative") for category in CATEGORIES)),
    )
    suggestions_df = suggest_lexicon_words(
        corpus(sections), lexicon_df, limit=1, reach=1
    )
    assert_rows_equal(suggestions_df, [("negative", 1, "fraud", 2 / (2 + 20))])


def test_topic_model_separates_two_distinct_vocabularies(corpus):
    rng = random.Random(3)
    topic_words = [
        ["oil", "well", "drill", "barrel"],
        ["drug", "trial", "dose", "patient"],
    ]
    sections = [
        (i, [*rng.choices(topic_words[i % 2], k=30), "company"]) for i in range(40)
    ] + [(99, ["2020"])]
    mixtures_pdf = fit_topic_mixtures(
        corpus(sections), n_topics=2, n_words=4
    ).toPandas()
    assert np.allclose(mixtures_pdf.groupby("section_id").weight.sum(), np.ones(41))
    dominant_pdf = mixtures_pdf[mixtures_pdf.weight > 0.9]
    assert len(dominant_pdf) == 40
    assert all(
        set(row.top_words.split()) == set(topic_words[row.section_id % 2])
        for row in dominant_pdf.itertuples()
    )
    assert fit_topic_mixtures(corpus([])).isEmpty()


def test_suggestions_recover_held_out_lexicon_words(corpus, table):
    rng = random.Random(4)
    templates = [
        (["suffered", "feared"], ["loss", "default", "fraud"], ["again", "badly"]),
        (["enjoyed", "praised"], ["gain", "success", "boom"], ["again", "happily"]),
        (["opened", "painted"], ["door", "office", "store"], ["again", "today"]),
    ]
    sections = [
        (i, [rng.choice(slot) for slot in templates[i % 3]]) for i in range(600)
    ]
    word_categories = {
        "loss": "negative",
        "default": "negative",
        "gain": "positive",
        "success": "positive",
        "door": None,
    }
    lexicon_df = table(
        "tone_lexicon",
        *(
            (word, *(int(c == category) for c in CATEGORIES))
            for word, category in word_categories.items()
        ),
    )
    suggestions_df = suggest_lexicon_words(corpus(sections), lexicon_df, limit=1)
    assert_rows_equal(
        suggestions_df.select("category", "word"),
        [("negative", "fraud"), ("positive", "boom")],
    )


def test_text_classifier_predicts_bankruptcy_for_held_out_companies(spark, samples):
    scores_pdf = prediction.distress_text_classifier(
        spark, f"{samples}/sf0.1"
    ).toPandas()
    assert (
        scores_pdf.risk.between(0, 1).all()
        and (scores_pdf.held_out == (scores_pdf.cik.astype(int) % 3 == 0)).all()
    )
    assert area_under_curve(scores_pdf[scores_pdf.held_out]) >= 0.65


def test_saved_classifier_ranks_unseen_archived_reports(spark, samples, tmp_path):
    ranking_pdf = prediction.distress_watchlist(
        spark, f"{samples}/sf0.1", str(tmp_path)
    ).toPandas()
    assert (
        area_under_curve(ranking_pdf) >= 0.6
        and not ranking_pdf.duplicated(["cik", "filing_date"]).any()
    )
    for _, group in ranking_pdf.sort_values("place").groupby("year"):
        assert (
            list(group.place) == list(range(1, len(group) + 1))
            and group.risk.is_monotonic_decreasing
        )
    assert spark.read.parquet(f"{tmp_path}/rejected").count() > 0


@pytest.mark.parametrize(
    "training", [[("1", True, ["loss"]), ("2", False, ["gain"])], []]
)
def test_saved_classifier_reproduces_scores(table, tmp_path, training):
    filings_df = table(
        "cik string, failed boolean, tokens array<string>",
        *training,
        ("3", False, ["loss"]),
    )
    # Observing any query makes the session unserializable, so the classifier must not rely on serializing it.
    filings_df.observe(Observation(), count("*")).collect()
    scores_df = train_distress_classifier(filings_df, f"{tmp_path}/model")
    assert_rows_equal(
        score_filings(filings_df, f"{tmp_path}/model"), scores_df.drop("held_out")
    )
    assert scores_df.where("held_out").first().risk >= 0.5


def test_business_descriptions_predict_industry_for_held_out_companies(spark, samples):
    predictions_pdf = prediction.industry_from_text(
        spark, f"{samples}/sf0.1"
    ).toPandas()
    assert set(predictions_pdf.predicted) <= set(
        predictions_pdf.industry[~predictions_pdf.held_out].dropna()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].dropna()
    assert (held_out_pdf.predicted == held_out_pdf.industry).mean() >= 0.8


@pytest.mark.parametrize("known", ["10", "", None])
def test_predicted_industries_come_only_from_training_labels(table, known):
    sections_df = table(
        "cik string, tokens array<string>",
        ("1", ["oil"]),
        ("3", ["drug"]),
        ("4", ["drug"]),
    )
    industries_df = table("cik string, industry string", ("1", known), ("3", "20"))
    assert_rows_equal(
        predict_industries(sections_df, industries_df).select("predicted"),
        [(known,)] * 3,
    )
