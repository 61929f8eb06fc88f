"""Column expressions for a post's hashtag array. Tag comparisons are always exact and case-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, get, size, sort_array


def has_tags() -> Column:
    """Check whether the hashtag array is non-empty; null for a null array."""
    return size("hashtags") > 0


def tag_set() -> Column:
    """Return the distinct non-null tags in code-point order."""
    return sort_array(array_distinct(array_compact("hashtags")))


def first_tag_among(tags: Sequence[str]) -> Column:
    """Return the first element of the post's hashtag array that is in `tags`; null if there is none."""
    return get(F.filter("hashtags", lambda tag: tag.isin(list(tags))), 0)
