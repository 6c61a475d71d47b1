"""Batch lookups against the catalog: request intake, exact part-number
lookups and assembly-number lookups, each answering a whole table of
requests in one job.

Requests that share a query key and switches get the same ranked answer, so
ranking runs once per distinct (key, include_invalid, active_only) and the
ranked hits are joined back to the requests.  Items are matched and ranked on
a few narrow columns; texts and section data are joined to ranked items only.
Ranking keeps at most 500 rows per key with a literal limit, which Spark
applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.ordering import top_k_per_group
from partcatalog.functions.text import assembly_key, assembly_query_key, clean_text, normalize_part_number

HIT_COLUMNS = [
    "pricebook_item_id",
    "part_id",
    "part_number",
    "part_number_normalized",
    "description",
    "logan_part_number",
    "logan_description",
    "complete_assembly_number",
    "is_valid_candidate",
    "product_family",
    "version_name",
    "section_number",
    "sheet_number",
    "section_title",
    "source_workbook",
    "source_sheet",
    "source_row_number",
    "search_text_preview",
]
SIGNATURE = ["query_key", "effective_include_invalid", "effective_active_only"]


def item_context(catalog: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Every item with its part, version, section and search-text preview:
    inner joins to parts and versions, left joins to sections and the index.
    ``keep`` names further columns of the items."""
    items = catalog["pricebook_items"]
    parts = catalog["parts"].select("part_id", "part_number", "part_number_normalized")
    versions = catalog["pricebook_versions"].select(
        "pricebook_version_id", "product_family", "version_name", "is_active",
        F.col("created_at").alias("version_created_at"),
    )
    sections = catalog["pricebook_sections"].select(
        "section_id", "section_number", "sheet_number", F.col("title").alias("section_title")
    )
    index = catalog["item_search_index"].select(
        "pricebook_item_id", F.substring("search_text", 1, layout.SEARCH_PREVIEW_CHARS).alias("search_text_preview")
    )
    return (
        items.join(parts, "part_id", "inner")
        .join(versions, "pricebook_version_id", "inner")
        .join(sections, "section_id", "left")
        .join(index, "pricebook_item_id", "left")
        .select(*keep, *HIT_COLUMNS, "is_active", "version_created_at")
    )


def match_keys(catalog: dict[str, DataFrame]) -> DataFrame:
    """What matching and ranking need to know of every item."""
    versions = catalog["pricebook_versions"].select(
        "pricebook_version_id", "is_active", F.col("created_at").alias("version_created_at")
    )
    parts = catalog["parts"].select("part_id", F.col("part_number_normalized").alias("part_key"))
    items = catalog["pricebook_items"].select(
        "pricebook_item_id", "part_id", "pricebook_version_id", "is_valid_candidate", "complete_assembly_number"
    )
    return items.join(parts, "part_id").join(versions, "pricebook_version_id").drop("part_id", "pricebook_version_id")


def lookup_intake(lookups: DataFrame, brand_words: list[str] | None = None) -> DataFrame:
    """Validate lookup requests (retries already removed): normalized kind
    and query key, defaults applied, and a status of ``unknown_kind``,
    ``blank_query``, ``limit_out_of_range`` or ``accepted``."""
    kind_text = F.lower(F.trim(F.col("lookup_kind")))
    kind = F.when(kind_text.isin("part", "assembly"), kind_text)
    text = F.coalesce(F.col("query_text"), F.lit(""))
    key = (
        F.when(F.col("kind") == "part", normalize_part_number(F.col("_text")))
        .when(F.col("kind") == "assembly", assembly_query_key(F.col("_text"), brand_words))
    )
    limit = F.coalesce(F.col("result_limit"), F.lit(layout.DEFAULT_RESULT_LIMIT))
    staged = lookups.select(
        "lookup_id", "request_id", "line_no", kind.alias("kind"), text.alias("_text"),
        "result_limit", "include_invalid", "active_only", "requested_at", "received_at",
    ).withColumn("query_key", key)
    status = (
        F.when(F.col("kind").isNull(), F.lit("unknown_kind"))
        .when((F.col("query_key") == "") | (clean_text(F.col("_text")) == ""), F.lit("blank_query"))
        .when((F.col("effective_limit") < 1) | (F.col("effective_limit") > layout.MAX_RESULT_LIMIT), F.lit("limit_out_of_range"))
        .otherwise(F.lit("accepted"))
    )
    return (
        staged.withColumn("effective_limit", limit.cast("int"))
        .withColumn("effective_include_invalid", F.coalesce(F.col("include_invalid"), F.lit(False)))
        .withColumn("effective_active_only", F.coalesce(F.col("active_only"), F.lit(True)))
        .withColumn("status", status)
        .select(
            "lookup_id", "request_id", "line_no", "kind", "query_key", "effective_limit",
            "effective_include_invalid", "effective_active_only", "status", "requested_at", "received_at",
        )
    )


INTAKE_COLUMNS = [
    "lookup_id", "request_id", "line_no", "kind", "query_key", "effective_limit",
    "effective_include_invalid", "effective_active_only", "status",
]


def _scoped(hits: DataFrame) -> DataFrame:
    """Valid items only unless a request includes invalid ones; active
    versions only when a request asks for that."""
    return hits.where(
        (F.col("effective_include_invalid") | F.col("is_valid_candidate"))
        & (~F.col("effective_active_only") | F.col("is_active"))
    )


def _hit_order(extra: list[Column] | None = None) -> list[Column]:
    return [
        *(extra or []),
        F.col("is_valid_candidate").desc(),
        F.col("version_created_at").desc(),
        F.col("pricebook_item_id").asc(),
    ]


def _signatures(accepted: DataFrame) -> DataFrame:
    """Distinct keys and switches, with the largest limit asked for."""
    return accepted.groupBy(*SIGNATURE).agg(F.max("effective_limit").alias("largest_limit"))


def _answer(
    catalog: dict[str, DataFrame], accepted: DataFrame, hits: DataFrame, order: list[Column], extra: list[str]
) -> DataFrame:
    """Rank the hits of each signature, join the hit columns to the ranked
    items and hand them to every request, up to the request's limit."""
    ranked = top_k_per_group(hits, SIGNATURE, order, layout.MAX_RESULT_LIMIT).where(
        F.col("result_rank") <= F.col("largest_limit")
    ).select(*SIGNATURE, "pricebook_item_id", "result_rank", *extra)
    items = ranked.join(catalog["pricebook_items"], "pricebook_item_id")
    return _hand_out(accepted, item_context({**catalog, "pricebook_items": items}, keep=(*SIGNATURE, "result_rank", *extra)), extra)


def _hand_out(accepted: DataFrame, context: DataFrame, extra: list[str]) -> DataFrame:
    """The ranked items of each signature for every request that has it, up to
    the request's limit."""
    return (
        accepted.select("lookup_id", "effective_limit", *SIGNATURE)
        .join(context, SIGNATURE, "inner")
        .where(F.col("result_rank") <= F.col("effective_limit"))
        .select("lookup_id", F.col("result_rank").cast("int"), *HIT_COLUMNS, *extra)
    )


def exact_lookup(catalog: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """Ranked catalog occurrences of each accepted part lookup's key: valid
    first, newer version, lower item id; at most the request's limit."""
    keys = match_keys(catalog)
    signatures = _signatures(accepted)
    hits = _scoped(signatures.join(keys, keys.part_key == signatures.query_key, "inner"))
    return _answer(catalog, accepted, hits, _hit_order(), [])


def listed_lookup(listings: DataFrame, versions: DataFrame, accepted: DataFrame) -> DataFrame:
    """``exact_lookup`` from the sorted ``listings``, which hold all that a hit
    shows.  Only which ``versions`` are active is looked up, as that changes."""
    active = versions.select("pricebook_version_id", "is_active")
    keys = listings.select(
        F.col("part_number_normalized").alias("query_key"), "pricebook_item_id", "pricebook_version_id", "is_valid_candidate",
        "version_created_at",
    ).join(active, "pricebook_version_id")
    hits = _scoped(_signatures(accepted).join(keys, "query_key"))
    ranked = top_k_per_group(hits, SIGNATURE, _hit_order(), layout.MAX_RESULT_LIMIT).where(
        F.col("result_rank") <= F.col("largest_limit")
    ).select(*SIGNATURE, F.col("pricebook_item_id").alias("ranked_item"), "result_rank")
    shown = listings.select(*HIT_COLUMNS).join(ranked, F.expr("part_number_normalized = query_key AND pricebook_item_id = ranked_item"))
    return _hand_out(accepted, shown.drop("ranked_item"), [])


def answered(catalog: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """``lookup_id`` of the accepted lookups of either kind that have a hit."""
    keys = match_keys(catalog)
    flags = ["is_valid_candidate", "is_active"]
    parts = keys.select(F.col("part_key").alias("query_key"), *flags).distinct()
    assemblies = keys.select(assembly_key(F.col("complete_assembly_number")).alias("k"), *flags).where("k != ''").distinct()
    asked = accepted.select("kind", *SIGNATURE).distinct()
    exact = _scoped(asked.where("kind = 'part'").join(parts, "query_key"))
    by_assembly = asked.where("kind = 'assembly'")
    matches = assembly_matches(assemblies.select("k").distinct(), by_assembly.select(F.col("query_key").alias("q")).distinct())
    contained = _scoped(by_assembly.join(matches.withColumnRenamed("q", "query_key"), "query_key").join(assemblies, "k"))
    found = exact.select("kind", *SIGNATURE).unionByName(contained.select("kind", *SIGNATURE))
    return accepted.join(found, ["kind", *SIGNATURE], "left_semi").select("lookup_id")


def assembly_matches(keys: DataFrame, queries: DataFrame) -> DataFrame:
    """Match distinct stored assembly keys ``k`` with distinct query keys ``q``.

    Rank 0 when k = q, 1 when k = 'CA' + q, 2 when q has at least four
    characters and k contains q; the lowest rank per pair is kept.  The
    containment test is an equi-join of k's four-character windows with the one
    window of q that the fewest keys hold, confirmed with ``contains``.  Queries
    with a window that no key holds are left out, and a window that most keys
    hold joins only queries made of such windows.
    """
    exact = keys.join(queries, keys.k == queries.q, "inner").select("k", "q", F.lit(0).alias("rank"))
    prefixed = keys.join(queries, keys.k == F.concat(F.lit("CA"), queries.q), "inner").select(
        "k", "q", F.lit(1).alias("rank")
    )
    width = layout.MIN_CONTAINMENT_QUERY

    def windows(texts: DataFrame, text: str) -> DataFrame:
        places = F.sequence(F.lit(1), F.length(text) - (width - 1))
        found = F.array_distinct(F.transform(places, lambda i: F.substring(text, i, width)))
        return texts.where(F.length(text) >= width).select(text, F.size(found).alias("windows"), F.explode(found).alias("gram"))

    grams = windows(keys, "k").drop("windows")
    held = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("keys"))
    rarest = (
        windows(queries, "q").join(held, "gram")
        .groupBy("q", "windows").agg(F.count(F.lit(1)).alias("known"), F.min_by("gram", F.struct("keys", "gram")).alias("gram"))
        .where("known = windows").select("q", "gram")
    )
    contained = (
        grams.join(rarest, "gram", "inner")
        .where(F.col("k").contains(F.col("q")))
        .select("k", "q", F.lit(2).alias("rank"))
    )
    return exact.unionByName(prefixed).unionByName(contained).groupBy("k", "q").agg(F.min("rank").alias("rank"))


def assembly_lookup(catalog: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """Catalog items whose complete assembly number matches each accepted
    assembly lookup, ranked by match rank, then as exact lookups."""
    signatures = _signatures(accepted)
    keyed = match_keys(catalog).withColumn("k", assembly_key(F.col("complete_assembly_number"))).where("k != ''")
    matches = assembly_matches(keyed.select("k").distinct(), signatures.select(F.col("query_key").alias("q")).distinct())
    hits = _scoped(
        signatures.join(matches, signatures.query_key == matches.q, "inner").join(keyed, "k", "inner")
    ).withColumn("assembly_match_rank", F.col("rank").cast("int")).withColumn(
        "matched_assembly_number_normalized", F.col("query_key")
    )
    return _answer(
        catalog, accepted, hits, _hit_order([F.col("assembly_match_rank").asc()]),
        ["matched_assembly_number_normalized", "assembly_match_rank"],
    )


def active_item_counts(catalog: dict[str, DataFrame]) -> DataFrame:
    """``(part_id, active_item_count)``: valid items in active versions, for parts
    that have any."""
    active = catalog["pricebook_versions"].where("is_active").select("pricebook_version_id")
    listed = catalog["pricebook_items"].where("is_valid_candidate").join(active, "pricebook_version_id", "left_semi")
    return listed.groupBy("part_id").agg(F.count(F.lit(1)).alias("active_item_count"))


MIN_MENTION = 4


def part_mentions(catalog: dict[str, DataFrame], texts: DataFrame) -> DataFrame:
    """Catalog parts whose number stands in a text, for ``texts`` with
    ``lookup_id`` and ``text``.

    A number counts where letters or digits neither precede nor follow it and
    where it is not inside a longer number's mention.  Part numbers hold no
    spaces, so every distinct word is searched once: its pieces between such
    boundaries, at most as long as a stored number, are joined to the parts.
    """
    words = texts.select("lookup_id", F.explode(F.split(F.upper(clean_text("text")), " ")).alias("word")).distinct()
    marked = words.select("word").distinct().where(F.length("word") >= MIN_MENTION).select(
        "word", F.concat(F.lit(" "), F.regexp_replace("word", r"[\p{L}\p{Nd}]", "a"), F.lit(" ")).alias("marks")
    )  # marks has 'a' for a letter or digit; position i of the word is i + 1 there
    starts = F.filter(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring("marks", i, 1) != "a")
    lengths = F.sequence(F.lit(MIN_MENTION), F.lit(layout.WIDTH_PART))
    ends = F.filter(
        F.transform(lengths, lambda n: F.col("start") + n),
        lambda end: (end <= F.length("word") + 1) & (F.substring("marks", end + 1, 1) != "a"),
    )
    pieces = marked.select("word", "marks", F.explode(starts).alias("start")).select(
        "word", "start", F.explode(ends).alias("end")
    ).withColumn("key", F.substring("word", F.col("start"), F.col("end") - F.col("start")))
    parts = catalog["parts"].where(~F.col("is_placeholder") & (F.length("part_number_normalized") >= MIN_MENTION))
    found = pieces.join(parts.withColumnRenamed("part_number_normalized", "key"), "key")
    # A mention lies inside a longer one if one that starts no later ends
    # later, or one that starts earlier ends no earlier.
    earlier = Window.partitionBy("word").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    whole = found.withColumn("reached", F.max("end").over(earlier)).where("reached IS NULL OR reached < end")
    mentions = words.join(whole.select("word", "part_id", "part_number").distinct(), "word").select(
        "lookup_id", "part_id", "part_number"
    ).distinct()
    return mentions.join(active_item_counts(catalog), "part_id", "left").select(
        "lookup_id", "part_id", "part_number", F.coalesce("active_item_count", F.lit(0)).cast("long").alias("active_item_count")
    )


def single_lookup(
    catalog: dict[str, DataFrame], part_number: str | None, include_invalid: bool = False, active_only: bool = True,
    limit: int = layout.DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """The ranked hits of one part number.  A blank number and a limit outside
    1 to 500 raise ``ValueError``; an unknown number gives no rows."""
    if not 1 <= limit <= layout.MAX_RESULT_LIMIT:
        raise ValueError(f"limit must be between 1 and {layout.MAX_RESULT_LIMIT}, not {limit}")
    spark = catalog["parts"].sparkSession
    asked = spark.createDataFrame(
        [(0, part_number, limit, include_invalid, active_only)],
        "lookup_id bigint, text string, effective_limit int, effective_include_invalid boolean, effective_active_only boolean",
    ).withColumn("query_key", normalize_part_number(F.col("text")))
    if not asked.first().query_key:
        raise ValueError("part number is blank")
    return exact_lookup(catalog, asked).drop("lookup_id")
