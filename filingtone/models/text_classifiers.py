"""Text classifiers trained directly on tokens.

Feature hashing maps tokens to a fixed number of features, so no vocabulary is built and model size doesn't
grow with the corpus.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    lit,
)

from filingtone.operators.joins import lookup_join
from filingtone.workspace import materialize

N_FEATURES = 2**16


def is_held_out() -> Column:
    """Flag the holdout set used for evaluation: all filings from a third of the companies."""
    return col("cik").cast("long") % 3 == 0


def filing_tokens(tokenized_df: DataFrame) -> DataFrame:
    """Return one row per filing with the combined ``tokens`` of its few current sections.

    Tokens are deduplicated within each section so that boilerplate words don't dominate.
    """
    group_keys = [
        name
        for name in tokenized_df.columns
        if name not in ("section_id", "section_name", "tokens")
    ]
    return tokenized_df.groupBy(*group_keys).agg(
        flatten(collect_list(array_distinct("tokens"))).alias("tokens")
    )


def _risk_column() -> Column:
    return vector_to_array("probability")[1].alias("risk")


def train_distress_classifier(filings: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model that predicts ``failed`` from ``tokens``, excluding held-out filings from training.

    Returns every filing with ``held_out`` and its ``risk`` in place of its tokens.
    """
    feature_stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=N_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    flagged_df = filings.withColumn("held_out", is_held_out())
    passthrough_cols = [name for name in flagged_df.columns if name != "tokens"]
    features_df = materialize(
        PipelineModel(feature_stages)
        .transform(flagged_df)
        .select(*passthrough_cols, "features")
    )

    # Add one empty pseudo-example per class to smooth the base rate, so the model can be fitted even with no failures.
    prior_df = filings.sparkSession.range(2, numPartitions=1).select(
        "id", array().cast("array<string>").alias("tokens")
    )
    train_df = features_df.filter(~col("held_out")).select(
        col("failed").cast("long").alias("label"), "features"
    )
    train_df = train_df.union(
        PipelineModel(feature_stages).transform(prior_df).select("id", "features")
    )
    classifier = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    ).fit(train_df)
    PipelineModel([*feature_stages, classifier]).save(model_path)
    # Reload the model: a freshly fitted one references its SparkSession, which can't always be serialised to executors.
    return (
        PipelineModel.load(model_path)
        .stages[-1]
        .transform(features_df)
        .select(*passthrough_cols, _risk_column())
    )


def score_filings(filings: DataFrame, model_path: str) -> DataFrame:
    """Score new filings with a saved classifier, replacing ``tokens`` with ``risk``."""
    return (
        PipelineModel.load(model_path)
        .transform(filings)
        .select(*filings.drop("tokens").columns, _risk_column())
    )


def predict_industries(sections: DataFrame, industries: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the company's listed ``industry``, a ``held_out`` flag and the ``predicted`` industry.

    Trains complement naive Bayes (Rennie et al., 2003) on companies that have an industry label and aren't
    held out. If there are none, all predictions are null.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    labelled_df = lookup_join(
        hashing_tf.transform(sections).drop("tokens"), industries, ["cik"], "left"
    )
    features_df = materialize(labelled_df.withColumn("held_out", is_held_out()))
    passthrough_cols = features_df.drop("features").columns
    train_df = features_df.filter(col("industry").isNotNull() & ~col("held_out"))
    if train_df.isEmpty():
        return features_df.select(
            *passthrough_cols, lit(None).cast("string").alias("predicted")
        )

    # Companies reuse their wording across reports, so normalise each company's sample weights to sum to 1.
    sample_weights = train_df.groupBy("cik").agg((1 / count("*")).alias("vote"))
    indexer = StringIndexer(
        inputCol="industry", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    examples = indexer.transform(lookup_join(train_df, sample_weights, ["cik"]))
    classifier = NaiveBayes(
        weightCol="vote", smoothing=0.1, modelType="complement"
    ).fit(examples)
    predicted_industry = lit(indexer.labels)[col("prediction").cast("int")]
    return classifier.transform(features_df).select(
        *passthrough_cols, predicted_industry.alias("predicted")
    )
