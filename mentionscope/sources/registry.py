"""The package registry: tracked names, their maintainers and profile links."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mentionscope.functions.text import person_slug


def with_registry_order(registry: DataFrame) -> DataFrame:
    """Tag rows with their order in the registry file, so "first row" is defined."""
    return registry.withColumn("registry_row", F.monotonically_increasing_id())


def registry_scan(registry: DataFrame, deny: Iterable[str] = ()) -> DataFrame:
    """(name, maintainer[, registry_row]): trimmed non-blank names not on the deny list.

    Repeated names stay repeated; a NULL maintainer is kept.
    """
    deny = list(deny)
    ordered = registry if "registry_row" in registry.columns else with_registry_order(registry)
    rows = ordered.select(F.trim("package_name").alias("name"), "maintainer", "registry_row")
    rows = rows.where(F.col("name").isNotNull() & (F.col("name") != ""))
    if deny:
        rows = rows.where(~F.col("name").isin(deny))
    return rows


def registry_denylist(registry: DataFrame, names: Iterable[str]) -> DataFrame:
    """Registry rows whose name is not exactly (case-sensitive, untrimmed) one of ``names``."""
    names = list(names)
    if not names:
        return registry
    return registry.where(~F.coalesce(F.col("package_name").isin(names), F.lit(False)))


def first_maintainers(tracked: DataFrame) -> DataFrame:
    """(name, maintainer): the maintainer on the first registry row of each name."""
    return tracked.groupBy("name").agg(F.min_by("maintainer", "registry_row").alias("maintainer"))


def registry_quality(registry: DataFrame) -> DataFrame:
    """Names a matcher must treat specially: repeated, blank, padded or without maintainer."""
    stats = registry.groupBy("package_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("maintainer").alias("n_maintainers"))
    flagged = stats.select(
        "package_name", "n_rows",
        (F.trim("package_name") == "").alias("is_blank"),
        (F.trim("package_name") != F.col("package_name")).alias("is_padded"),
        "n_maintainers")
    return flagged.where((F.col("n_rows") > 1) | F.col("is_blank") | F.col("is_padded")
                         | (F.col("n_maintainers") == 0))


def published_registry(documents: DataFrame) -> DataFrame:
    """(name, maintainer) of every entry in the published JSON documents, repeats and blank names included.

    A document that is no valid JSON, names a key twice or has no ``packages`` array gives no entries.  The parser
    stops at the end of the first value, so a document has to be valid in an array and in an object: nothing that
    follows the value fits both.  Elements that are no objects have no name and are left out.
    """
    text = F.trim("document")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    entries = F.try_variant_get(in_object, "$.d.packages", "array<variant>")
    rows = documents.where(in_array.isNotNull()).select(F.explode(entries).alias("entry"))
    fields = [F.try_variant_get("entry", f"$.{name}", "string").alias(name) for name in ("name", "maintainer")]
    return rows.where(F.schema_of_variant("entry").startswith("OBJECT")).select(*fields)


def compare_registries(published: DataFrame, registry: DataFrame) -> DataFrame:
    """Name by name: entries on either side, and whether both have the same maintainers.

    Rows are counted per name and maintainer first, then per name, so no list of maintainers is gathered."""
    sides = published.select("name", "maintainer", F.lit(1).alias("d"), F.lit(0).alias("t")).union(
        registry.select("package_name", "maintainer", F.lit(0), F.lit(1)))
    named = sides.withColumn("name", F.trim("name")).where("name <> ''")
    people = named.groupBy("name", "maintainer").agg(F.sum("d").alias("d"), F.sum("t").alias("t"))
    differs = F.col("maintainer").isNotNull() & ((F.col("d") > 0) != (F.col("t") > 0))
    names = people.groupBy("name").agg(F.sum("d").alias("n_document"), F.sum("t").alias("n_table"), F.max(differs).alias("differs"))
    same = (F.col("n_document") > 0) & (F.col("n_table") > 0) & ~F.col("differs")
    return names.select("name", "n_document", "n_table", same.alias("same_maintainers"))


def registry_json_scan(spark: SparkSession, documents: DataFrame, registry: DataFrame, out_path: str) -> DataFrame:
    """Write the published registry as a table of name and maintainer to ``out_path``, and compare it with ``registry``."""
    published_registry(documents).write.mode("errorifexists").parquet(out_path)
    return compare_registries(spark.read.parquet(out_path), registry)


def maintainer_profiles(registry: DataFrame, people_base_url: str) -> DataFrame:
    """(maintainer, slug, profile_url) for each distinct non-NULL maintainer."""
    people = registry.select("maintainer").where(F.col("maintainer").isNotNull()).distinct()
    slug = person_slug(F.col("maintainer"))
    return people.select("maintainer", slug.alias("slug"),
                         F.concat(F.lit(people_base_url), slug).alias("profile_url"))


def first_registry_row(registry: DataFrame, key: str = "name") -> DataFrame:
    """One row per ``key``, the first in registry order."""
    w = Window.partitionBy(key).orderBy("registry_row")
    return registry.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
