"""Country prediction from a post's text, hashtags and user description."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)

from tagtide.functions.tags import tag_set
from tagtide.functions.text import TEXT_COLUMNS, extract_terms
from tagtide.plans.checkpoints import Measured, measure
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import ensure_min_partitions, with_row_key
from tagtide.sources.posts import write_parquet

_INPUT_COLUMNS = ("hashtags", *TEXT_COLUMNS)
_RULE_SCHEMA = "cue BIGINT, predicted_country STRING, probability DOUBLE"


@dataclass(frozen=True)
class CountryModel:
    """A decision list (Yarowsky, 1994) mapping each feature (`cue`) to its most likely country and its probability.

    A post is classified by its highest-probability rule. Rare features are not pruned, and the rules are stored as a
    distributed table with one row per feature, so prediction avoids a cross join of posts and countries.
    """

    rules: Measured

    @classmethod
    def train(
        cls, posts: DataFrame, path: str, smoothing: float = 1.0
    ) -> "CountryModel":
        """Train on posts with a country code, overwrite the model at `path`, and return the reloaded model.

        `smoothing` is a pseudocount of posts from other countries, added when estimating each rule's probability.
        """
        labeled_posts = ensure_min_partitions(
            posts.where(col("country_code").isNotNull()).select(
                "country_code", *_INPUT_COLUMNS
            )
        )
        rules = (
            labeled_posts.select(
                "country_code", explode(_extract_features()).alias("cue")
            )
            .groupBy("cue", "country_code")
            .count()
            .groupBy("cue")
            .agg(
                F.min(struct(-col("count"), "country_code"))["country_code"].alias(
                    "predicted_country"
                ),
                ((F.max("count") - 0.5) / (F.sum("count") + smoothing)).alias(
                    "probability"
                ),
            )
        )
        write_parquet(rules, path)
        return cls.load(posts.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountryModel":
        """Load a model saved by `train`."""
        return cls(measure(spark.read.schema(_RULE_SCHEMA).parquet(path)))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Return (id, country_code, predicted_country, probability) per row; the last two are null if no rule matches."""
        group_cols = ["row_key", "id", "country_code"]
        keyed_posts = with_row_key(
            ensure_min_partitions(posts.select(*group_cols[1:], *_INPUT_COLUMNS))
        )
        return (
            lookup_join(
                keyed_posts.select(
                    *group_cols, explode(_extract_features()).alias("cue")
                ),
                self.rules,
                "cue",
                "left",
            )
            .groupBy(group_cols)
            .agg(F.max(struct("probability", "predicted_country")).alias("best"))
            .select(*group_cols[1:], "best.predicted_country", "best.probability")
        )


def _extract_features() -> Column:
    """Return hashed features: terms, hashtags, the full description as an author proxy, and a constant fallback."""
    feature_groups = {
        "text": extract_terms("text"),
        "description": extract_terms("user_description"),
        "tag": coalesce(tag_set(), array()),
        "author": array("user_description"),
        "any": array(lit("")),
    }
    return concat(
        *(
            _hash_features(namespace, values)
            for namespace, values in feature_groups.items()
        )
    )


def _hash_features(namespace: str, values: Column) -> Column:
    return transform(values, lambda value: xxhash64(lit(namespace), value))
