"""A news sentiment classifier trained on stored labels instead of using a lexicon."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.sentiment_rules import NEGATIONS
from tickloom.models.training import stratified_split
from tickloom.operators.frames import with_columns_evaluated_once
from tickloom.operators.sentiment import article_text
from tickloom.settings import NEUTRAL, SENTIMENTS
from tickloom.sources.scratch import materialize

NUM_HASH_FEATURES = 2**14
REG_PARAM = 0.01
# The solver runs until its relative improvement falls below this, with no practical iteration cap.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1


def fit_predict_sentiment(news: DataFrame) -> DataFrame:
    """Train one model on 75% of the validly labelled articles and predict every article's label.

    ``label`` is the stored label if it is valid, otherwise null. ``held_out`` flags the 25% of each
    class that is excluded from training.
    """
    articles = news.withColumn(
        "label", F.expr(f"IF(sentiment IN {SENTIMENTS}, sentiment, NULL)")
    )
    labelled = articles.filter("label IS NOT NULL").select("news_id", "label")
    split_df = stratified_split(labelled, ["label"], "news_id").drop("label")
    features = materialize(
        _with_hashed_features(articles)
        .join(split_df, "news_id", "left")
        .fillna(False, ["held_out"])
    )

    labels = F.lit(list(SENTIMENTS))
    train_df = features.filter("label IS NOT NULL AND NOT held_out").withColumn(
        "target", F.array_position(labels, F.col("label")) - 1
    )
    if train_df.isEmpty():
        return features.select(
            "news_id", "label", "held_out", F.lit(NEUTRAL).alias("predicted")
        )
    model = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=REG_PARAM,
        elasticNetParam=1.0,
        maxIter=_MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(train_df)
    predicted = labels[F.col("prediction").cast("int")].alias("predicted")
    return model.transform(features).select("news_id", "label", "held_out", predicted)


def _with_hashed_features(articles: DataFrame) -> DataFrame:
    """Hash each article's words, treating the three words after a negation as distinct terms."""
    words = F.regexp_extract_all(
        F.lower(article_text()), F.lit(r"\p{L}+(?:'\p{L}+)?"), 0
    )
    negation_flags = (
        f"transform(words, w -> w IN {('no', *NEGATIONS)} OR endswith(w, 'n\\'t'))"
    )
    is_negated = " OR ".join(f"get(negates, i - {offset})" for offset in (1, 2, 3))
    tokenized = with_columns_evaluated_once(
        with_columns_evaluated_once(articles, words=words),
        negates=F.expr(negation_flags),
    )
    terms_df = tokenized.selectExpr(
        "news_id",
        "label",
        f"transform(words, (w, i) -> IF({is_negated}, '!' || w, w)) AS terms",
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(terms_df).drop("terms")
