"""Queries for each stage of the word-frequency classifier and for its evaluation experiments."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.classifier import drift, evaluation, experiments, labels, model, scoring
from tagtide.classifier.model import WordModel
from tagtide.jobs import models
from tagtide.jobs.core import SAMPLE_SIZE
from tagtide.plans.checkpoints import scratch_folder
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import table, table_path

_OUTCOMES = f"WITH {sql.labeled_ctes()}, {sql.classifier_ctes()}"

_TALLIES = """count(label) AS total, count(*) FILTER (predicted_label = label) AS correct,
    count(label) - count(predicted_label) AS unmatched, correct / greatest(total, 1) AS accuracy"""


def _load_posts_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordModel]:
    posts = table(spark, data_dir, "topic_posts")
    return posts, WordModel.train(posts)


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and label for each topic."""
    return labels.topic_labels(table(spark, data_dir, "topic_posts")).frame


TOPIC_LABELS_SQL = f"WITH {sql.labeled_ctes()} SELECT * FROM topic_numbers"


def labeled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its label and train/test assignment."""
    posts = table(spark, data_dir, "topic_posts")
    return labels.labeled_split(posts, labels.topic_labels(posts))


LABELED_SPLIT_SQL = f"WITH {sql.labeled_ctes()} SELECT id, text, topic, user_description, label, is_training FROM labeled"


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in the classifier's input."""
    return model.explode_post_words(labeled_split(spark, data_dir), "id", "label")


POST_WORDS_SQL = (
    f"WITH {sql.labeled_ctes()} SELECT id, label, unnest(words) AS word FROM labeled"
)


def label_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each training word per label, before the vocabulary is truncated."""
    return model.count_words(
        labeled_split(spark, data_dir).where("is_training"), "label"
    )


LABEL_WORD_COUNTS_SQL = f"""
    WITH {sql.labeled_ctes()}
    SELECT label, word, count(*) AS word_count
    FROM (SELECT label, unnest(words) AS word FROM labeled WHERE is_training) GROUP BY ALL"""


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its 200 most frequent training words per topic."""
    model_path = scratch_folder(spark, "model")
    models.train_model(
        spark, table_path(data_dir, "topic_posts"), model_path, hold_out=True
    )
    return WordModel.load(spark, model_path).describe()


TRAIN_TOPIC_MODEL_SQL = f"""
    {_OUTCOMES} SELECT label, topic, word, word_count, rank FROM vocabulary JOIN topic_numbers USING (label)"""


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test post against every topic with which it shares vocabulary."""
    return scoring.label_scores(*_load_posts_and_train(spark, data_dir))


LABEL_SCORES_SQL = f"{_OUTCOMES} SELECT * EXCLUDE (model) FROM scores"


def best_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring label and its weight for each test post."""
    return scoring.best_labels(*_load_posts_and_train(spark, data_dir))


BEST_LABEL_SQL = f"{_OUTCOMES} SELECT * EXCLUDE (model) FROM best"


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample predictions for the ten test posts with the lowest ids."""
    predictions = scoring.predict_held_out(*_load_posts_and_train(spark, data_dir))
    return predictions.orderBy(predictions.columns).limit(SAMPLE_SIZE)


PREDICTION_SAMPLE_SQL = (
    f"{_OUTCOMES} {sql.PREDICTIONS} ORDER BY ALL NULLS FIRST LIMIT 10"
)


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy two ways: counting unmatched posts as correct and as incorrect."""
    return evaluation.classifier_metrics(
        scoring.held_out_outcomes(*_load_posts_and_train(spark, data_dir))
    )


CLASSIFIER_METRICS_SQL = f"""
    {_OUTCOMES}
    SELECT total AS total_predictions, correct + unmatched AS correct_predictions, unmatched,
        (correct + unmatched) / greatest(total, 1) AS accuracy, correct / greatest(total, 1) AS strict_accuracy
    FROM (SELECT {_TALLIES} FROM outcomes)"""


def topic_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted topics."""
    posts, word_model = _load_posts_and_train(spark, data_dir)
    return evaluation.confusion_matrix(
        scoring.held_out_outcomes(posts, word_model), word_model.labels
    )


TOPIC_CONFUSION_MATRIX_SQL = f"""
    {_OUTCOMES}
    SELECT outcomes.topic, guess.topic AS predicted_topic, count(*) AS row_count
    FROM outcomes LEFT JOIN topic_numbers guess ON guess.label = predicted_label GROUP BY ALL"""


def topic_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per topic."""
    posts, word_model = _load_posts_and_train(spark, data_dir)
    return evaluation.precision_recall(
        scoring.held_out_outcomes(posts, word_model), word_model.labels
    )


TOPIC_PRECISION_RECALL_SQL = f"""
    {_OUTCOMES},
    counts AS (
        SELECT topic,
            (SELECT count(*) FROM outcomes WHERE label = known.label) AS actual,
            (SELECT count(*) FROM outcomes WHERE predicted_label = known.label) AS predicted,
            (SELECT count(*) FROM outcomes WHERE label = known.label AND predicted_label = label) AS correct
        FROM topic_numbers known WHERE topic IS NOT NULL)
    SELECT *, correct / greatest(predicted, 1) AS precision, correct / greatest(actual, 1) AS recall,
        2 * correct / greatest(actual + predicted, 1) AS f1
    FROM counts"""


def accuracy_without_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with and without hashtags to measure label leakage from the topic's own hashtag."""
    return experiments.accuracy_without_hashtags(table(spark, data_dir, "topic_posts"))


ACCURACY_WITHOUT_HASHTAGS_SQL = f"""
    WITH {sql.labeled_ctes()},
    variants AS (
        SELECT 'all_words' AS model, * FROM labeled
        UNION ALL
        SELECT 'no_hashtags', * REPLACE (list_filter(words, lambda word: word NOT LIKE '%#%') AS words) FROM labeled),
    {sql.classifier_ctes("FROM variants WHERE is_training", "FROM variants WHERE NOT is_training")}
    SELECT model AS variant, {_TALLIES}
    FROM (SELECT unnest(['all_words', 'no_hashtags']) AS model) LEFT JOIN outcomes USING (model) GROUP BY model"""


def vocabulary_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for several per-topic vocabulary sizes."""
    return experiments.vocabulary_size_sweep(table(spark, data_dir, "topic_posts"))


_EACH_SIZE = "SELECT unnest([25, 50, 100, 200, 500, 2000]) AS model"

VOCABULARY_SIZE_SWEEP_SQL = f"""
    WITH {sql.labeled_ctes()}, variants AS ({_EACH_SIZE}, * FROM labeled),
    {sql.classifier_ctes("FROM variants WHERE is_training", "FROM variants WHERE NOT is_training", top_words="model")}
    SELECT model AS top_words, {_TALLIES} FROM ({_EACH_SIZE}) LEFT JOIN outcomes USING (model) GROUP BY model"""


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each of ten cross-validation folds, assigned by hashing the post id."""
    return experiments.cross_validate(table(spark, data_dir, "topic_posts"))


_EACH_FOLD = "SELECT unnest(range(10))::INT AS model"

CROSS_VALIDATE_CLASSIFIER_SQL = f"""
    WITH {sql.labeled_ctes()}, variants AS ({_EACH_FOLD}, * FROM labeled),
    {sql.classifier_ctes("FROM variants WHERE fold IS DISTINCT FROM model", "FROM variants WHERE fold = model")}
    SELECT model AS fold, {_TALLIES} FROM ({_EACH_FOLD}) LEFT JOIN outcomes USING (model) GROUP BY model"""


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each week using a model trained on all preceding weeks."""
    return experiments.weekly_backtest(table(spark, data_dir, "topic_posts"))


WEEKLY_BACKTEST_SQL = f"""
    WITH {sql.dated_cte("topic_posts")},
    usable AS MATERIALIZED (
        SELECT row_number() OVER () AS id, topic AS label, week_start, {sql.WORDS} AS words
        FROM dated WHERE topic IS NOT NULL AND post_time IS NOT NULL),
    earlier AS (SELECT * FROM (SELECT DISTINCT week_start AS model FROM usable) JOIN usable ON week_start < model),
    {sql.classifier_ctes("FROM earlier", "SELECT week_start AS model, * FROM usable")}
    SELECT model AS week_start, training_rows, {_TALLIES}
    FROM (SELECT model, count(*) AS training_rows FROM earlier GROUP BY model) JOIN outcomes USING (model)
    GROUP BY model, training_rows"""


def label_topicless_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved model to predict a topic for each post whose hashtags include none of the model's topics."""
    model_path = scratch_folder(spark, "model")
    models.train_model(spark, table_path(data_dir, "topic_posts"), model_path)
    return models.label_topicless_posts(
        spark,
        table_path(data_dir, "posts"),
        model_path,
        scratch_folder(spark, "labels"),
    )


LABEL_TOPICLESS_POSTS_SQL = f"""
    WITH {sql.labeled_ctes()},
    topicless AS (
        SELECT 0 AS model, row_number() OVER () AS id, 0 AS label, id AS post_id, country_code, {sql.WORDS} AS words
        FROM posts WHERE list_has_any(hashtags, (SELECT list(DISTINCT topic) FROM labeled)) IS NOT TRUE),
    {sql.classifier_ctes("SELECT 0 AS model, * FROM labeled", "FROM topicless")}
    SELECT post_id AS id, country_code, topic AS predicted_topic, confidence
    FROM outcomes LEFT JOIN topic_numbers ON topic_numbers.label = predicted_label"""


def distinctive_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words that best distinguish each topic from the others."""
    return model.distinctive_words(table(spark, data_dir, "topic_posts"))


DISTINCTIVE_TOPIC_WORDS_SQL = f"""
    WITH counts AS (
        SELECT topic, word, count(*) AS word_count, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS total_count,
            word_count / total_count AS share
        FROM (SELECT topic, unnest({sql.WORDS}) AS word FROM topic_posts WHERE topic IS NOT NULL)
        WHERE word NOT LIKE '%#%' GROUP BY topic, word)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY share DESC, word_count DESC, word))::INT AS rank,
        word, word_count, total_count, share
    FROM counts WHERE word_count >= 5 QUALIFY rank <= 20"""


def topic_word_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each topic's weekly word distribution from that of all its earlier posts."""
    return drift.topic_word_drift(table(spark, data_dir, "topic_posts"))


TOPIC_WORD_DRIFT_SQL = f"""
    WITH {sql.dated_cte("topic_posts")},
    uses AS (
        SELECT topic, date_trunc('week', post_day)::DATE AS week, unnest({sql.WORDS}) AS word
        FROM dated WHERE topic IS NOT NULL AND post_day IS NOT NULL),
    counts AS (
        SELECT topic, week_start, word, count(*) FILTER (week = week_start) AS now, count(*) - now AS earlier
        FROM uses JOIN (SELECT DISTINCT topic, week AS week_start FROM uses) USING (topic)
        WHERE week <= week_start GROUP BY 1, 2, 3),
    shares AS (
        SELECT *, now / sum(now) OVER weeks AS p, earlier / nullif(sum(earlier) OVER weeks, 0) AS q
        FROM counts WINDOW weeks AS (PARTITION BY topic, week_start))
    SELECT topic, week_start, sum(now)::BIGINT AS word_count, sum(earlier)::BIGINT AS earlier_count,
        sum(if(earlier = 0, now, 0))::BIGINT AS unseen_count,
        sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 AS divergence
    FROM shares WHERE q IS NOT NULL GROUP BY 1, 2"""
