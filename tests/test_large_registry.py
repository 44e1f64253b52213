"""Names beside the tracked ones, however many, change no result."""

import datetime as dt

from pyspark.sql import functions as F

from mentionscope.plans.reports import archive_mention_posts, package_reach
from mentionscope.plans.social import social_candidates
from mentionscope.settings import DEFAULT_SETTINGS
from mentionscope.sources.tables import load_table
from tests.compare import spark_rows


def test_sixty_thousand_more_names(spark, small_dir):
    posts, registry = (load_table(spark, small_dir, t) for t in ("social_posts", "package_registry"))
    # Made-up names that no post has.
    more = spark.range(60_000).select(
        F.format_string("zz%d.unused", "id").alias("package_name"), F.lit("Nobody").alias("maintainer"),
        F.lit(None).cast("string").alias("description"), F.lit(dt.date(2024, 1, 1)).alias("added_on"))
    large = registry.unionByName(more)

    def results(names):
        return (spark_rows(package_reach(archive_mention_posts(posts, names))),
                spark_rows(social_candidates(posts, names, DEFAULT_SETTINGS, None, None)))

    few, many = results(registry), results(large)
    assert sum(few[0].values()) > 0 and sum(few[1].values()) > 0
    assert many == few
