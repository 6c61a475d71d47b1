"""What past requests say about the catalog: which editions listed a part when it
was asked for, which parts a mistyped number meant, and which parts users took
instead of the one they had asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog.functions.text import key_form, normalize_part_number
from partcatalog.operators.search import active_item_counts


def listed_in_force(catalog: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """For each accepted part lookup, the product families whose edition in force
    at ``requested_at`` had valid items of the part, with their number, and
    whether the family's active version still lists it.

    An edition is in force from its ``created_at`` until the next one of its
    family.
    """
    following = Window.partitionBy("family").orderBy("created_at", "pricebook_version_id")
    versions = catalog["pricebook_versions"].withColumn("family", key_form("product_family")).select(
        "pricebook_version_id", "family", "version_code", "is_active", "created_at",
        F.lead("created_at").over(following).alias("replaced_at"),
    )
    items = catalog["pricebook_items"].where("is_valid_candidate").groupBy("part_id", "pricebook_version_id").agg(
        F.count(F.lit(1)).alias("item_count")
    )
    listed = items.join(versions, "pricebook_version_id")
    now = listed.where("is_active").select("part_id", "family", F.lit(True).alias("listed_now"))
    parts = catalog["parts"].select("part_id", F.col("part_number_normalized").alias("query_key"))
    editions = listed.join(now, ["part_id", "family"], "left").join(parts, "part_id")
    in_force = (F.col("created_at") <= F.col("requested_at")) & (
        F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("requested_at"))
    )
    asked = accepted.select("lookup_id", "query_key", "requested_at")
    return asked.join(editions, "query_key").where(in_force).select(
        "lookup_id", F.col("family").alias("product_family"), "version_code", F.col("item_count").cast("long").alias("item_count"),
        F.coalesce("listed_now", F.lit(False)).alias("listed_now"),
    )


def _variants(text: str) -> Column:
    """A text and all texts with one of its characters left out."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def _swapped(a: str, b: str) -> Column:
    """Whether two neighbouring characters of ``a`` that changed places give ``b``."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return F.exists(
        places,
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))
        ) == F.col(b),
    )


def spelling_suggestions(catalog: dict[str, DataFrame], unanswered: DataFrame) -> DataFrame:
    """Parts, placeholders aside, whose number becomes the lookup's ``query_key``
    by one typing slip: a character added, dropped or replaced, or two
    neighbours swapped.

    Texts one slip apart share a variant with at most one character left out, so
    variants are joined and no text is compared with all others.
    """
    queries = unanswered.select("query_key").distinct()
    parts = catalog["parts"].where("NOT is_placeholder").select("part_id", "part_number", "part_number_normalized")
    asked = queries.select("query_key", F.explode(_variants("query_key")).alias("variant"))
    stored = parts.select("part_id", F.col("part_number_normalized").alias("stored_key"), F.explode(_variants("part_number_normalized")).alias("variant"))
    near = stored.join(asked, "variant").where("stored_key <> query_key").select("part_id", "stored_key", "query_key").distinct()
    longer = F.length("query_key") - F.length("stored_key")
    one_edit = F.levenshtein("stored_key", "query_key") == 1
    slip = (
        F.when(one_edit, F.when(longer == 1, F.lit("added")).when(longer == -1, F.lit("dropped")).otherwise(F.lit("replaced")))
        .when((longer == 0) & _swapped("stored_key", "query_key"), F.lit("swapped"))
    )
    found = near.select("part_id", "query_key", slip.alias("slip")).where("slip IS NOT NULL")
    return (
        unanswered.select("lookup_id", "query_key").join(found, "query_key")
        .join(parts.select("part_id", "part_number"), "part_id")
        .join(active_item_counts(catalog), "part_id", "left")
        .select("lookup_id", "part_id", "part_number", "slip", F.coalesce("active_item_count", F.lit(0)).cast("long").alias("active_item_count"))
    )


def accepted_alternates(catalog: dict[str, DataFrame], accepted: DataFrame, feedback: DataFrame) -> DataFrame:
    """Pairs of a requested part and another part that users accepted for it,
    with the verdicts on the pair.  Feedback without a verdict, on unknown
    parts and on placeholders doesn't count."""
    parts = catalog["parts"].where("NOT is_placeholder").select("part_id", F.col("part_number_normalized").alias("key"))
    verdicts = feedback.where("accepted IS NOT NULL").select(
        "lookup_id", normalize_part_number("part_number").alias("key"), "accepted", "user_code", "feedback_at"
    )
    shown = verdicts.join(parts, "key").drop("key").withColumnRenamed("part_id", "alternate_part_id")
    asked = accepted.select("lookup_id", F.col("query_key").alias("key")).join(parts, "key").select(
        "lookup_id", F.col("part_id").alias("requested_part_id")
    )
    pairs = shown.join(asked, "lookup_id").where("requested_part_id <> alternate_part_id")
    return pairs.groupBy("requested_part_id", "alternate_part_id").agg(
        F.count_if("accepted").alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"),
        F.count_distinct(F.when(F.col("accepted"), F.col("user_code"))).alias("user_count"),
        F.max(F.when(F.col("accepted"), F.col("feedback_at"))).alias("last_accepted_at"),
    ).where("accepted_count > 0")
