"""The product feed job.

Fetched catalogue pages arrive as JSON text: an object with the products under ``products`` or a
bare array of products. Spark's JSON functions tell whether a body is one JSON value, of any size
and with repeated keys or not; its product elements are then read as text and each element as a
``map<string,string>``, which keeps the difference between a missing key and an explicit JSON
null. Where products are passed on, numbers stay as the page has them (``136.60`` stays ``136.60``).
Products are exploded into one record per element, projected to the chosen fields with a default for
missing keys, and the mean price per brand is reported. Bodies that do not parse, or hold no product
list, are set aside with the reason. All parsing runs in the JVM; no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.numeric import exact_mean
from tollgate.session import prepare_session
from tollgate.sources.files import STRICT_JSON, is_json, json_records, json_records_scan, read_table
from tollgate.tables.locations import fresh_location
from tollgate.tables.writers import create_table_as, json_write

DEFAULT_FIELDS = ["brand", "price"]
MISSING = "N/A"


def _element_texts(body: Column) -> Column:
    """The product elements of a body as JSON texts: the top-level array's elements, or those of
    the array under ``products``; NULL when the body holds neither or is not valid JSON."""
    top_is_array = body.rlike(r"^\s*\[")
    return F.when(is_json(body), F.when(top_is_array, F.from_json(body, "array<string>", STRICT_JSON)).otherwise(
        F.from_json(body, "struct<products: array<string>>", STRICT_JSON).getField("products")))


def parsed_products(feeds: DataFrame, body_column: str = "body", keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """One row per product element of every parsable body: the kept columns, ``position``
    (0-based index in its array) and ``product``, the element's keys mapped to their values as
    text (NULL for an element that is not an object).

    Numbers keep their value but not their spelling (136.60 reads 136.6), which is enough to calculate with
    them; :func:`tollgate.sources.files.json_records` keeps both and takes an extra write."""
    body = F.col(body_column)
    parsed = feeds.withColumn("__elements", _element_texts(body))
    exploded = parsed.select(*keep, F.posexplode(F.col("__elements")).alias("position", "__element"))
    return exploded.select(*keep, "position", F.from_json(F.col("__element"), "map<string,string>").alias("product"))


def field_text(product: Column, field: str, default: str = MISSING) -> Column:
    """One field of a product as text: ``default`` when the key is absent, NULL for JSON null,
    a string as is, and any other value as its JSON text."""
    present = F.coalesce(F.map_contains_key(product, F.lit(field)), F.lit(False))
    return F.when(~present, F.lit(default)).otherwise(product.getItem(field))


def select_with_default(records: DataFrame, fields: Sequence[str], default: str = MISSING) -> DataFrame:
    """Keep only the chosen product fields, one text column each."""
    return records.select("fetch_id", F.col("position").cast("int").alias("position"),
                          *[field_text(F.col("product"), f, default).alias(f) for f in fields])


def products_projected_from(feeds: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, default: str = MISSING) -> DataFrame:
    """The chosen fields of every product, exactly as the page gives them."""
    return select_with_default(json_records(feeds, keep=["fetch_id"]).withColumnRenamed("record", "product"), fields, default)


def invalid_feed_bodies_from(feeds: DataFrame) -> DataFrame:
    """Fetched pages whose body is not valid JSON (``invalid_json``) or holds no product list
    (``no_products``), with the body length in characters. Empty product lists are valid."""
    body = F.col("body")
    reason = F.when(~is_json(body), F.lit("invalid_json")).when(_element_texts(body).isNull(), F.lit("no_products"))
    return feeds.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "fetch_id", "source_url", "reason", F.length("body").cast("int").alias("body_length")
    )


def average_price_by_brand_from(projected: DataFrame) -> DataFrame:
    """Mean price per brand text (exact; 'N/A' and NULL brands are their own groups), rounded
    half away from zero to cents, highest first. Prices that do not read as a decimal number
    ('N/A', other text, NULL) are ignored."""
    price = F.col("price").try_cast("decimal(38,9)")
    return projected.groupBy("brand").agg(exact_mean(price, 2, 9).alias("avg_price")).orderBy(
        F.col("avg_price").desc_nulls_last()
    )


def write_projected(feeds: DataFrame, path: str, fields: Sequence[str] = DEFAULT_FIELDS, default: str = MISSING) -> DataFrame:
    """Write the projected records to ``path`` as JSON with nulls kept; returns the written records."""
    json_write(products_projected_from(feeds, fields, default), path)
    schema = "fetch_id bigint, position int, " + ", ".join(f"{f} string" for f in fields)
    return feeds.sparkSession.read.schema(schema).json(path)


def product_price_history_from(feeds: DataFrame) -> DataFrame:
    """One row per product and period of unchanged price, from every sighting of a product that has
    an id and a price that reads as a decimal number.

    Sightings are first joined up within each day, where a product that every page shows is
    split over many tasks; only the day's price changes are then ordered per product."""
    product = F.col("product")
    order = F.struct("fetched_at", "fetch_id", "position", "price")
    sightings = parsed_products(feeds, keep=("fetch_id", "fetched_at")).select(
        product["id"].alias("product_id"), product["price"].try_cast("decimal(38,9)").alias("price"), "fetched_at", "fetch_id",
        "position").where("product_id IS NOT NULL AND price IS NOT NULL")
    seen = sightings.select("product_id", "price", F.to_date("fetched_at").alias("day"), order.alias("first"), F.lit(1).alias("sightings"))

    def joined_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Successive rows with equal price become one row, numbered within ``keys``."""
        in_order = Window.partitionBy(*keys).orderBy("first")
        changed = rows.withColumn("changed", (~F.col("price").eqNullSafe(F.lag("price").over(in_order))).cast("long"))
        return changed.withColumn("period", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
            *keys, "period").agg(F.first("price").alias("price"), F.min("first").alias("first"), F.sum("sightings").alias("sightings"))

    periods = joined_up(joined_up(seen, ["product_id", "day"]), ["product_id"])
    following = F.lead("first.fetched_at").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.select("product_id", "period", F.col("price").cast("double").alias("price"),
                          F.col("first.fetched_at").alias("valid_from"), following.alias("valid_to"), "sightings")


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history of every product over all fetched pages."""
    prepare_session(spark)
    return product_price_history_from(read_table(spark, tables_dir, "product_feeds"))


def products_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per product element of every fetched page, holding brand and price, written as JSON
    and read back."""
    prepare_session(spark)
    return write_projected(read_table(spark, tables_dir, "product_feeds"), fresh_location(spark, "products_projected"))


def average_price_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean product price per brand from the projected records."""
    prepare_session(spark)
    return average_price_by_brand_from(select_with_default(parsed_products(read_table(spark, tables_dir, "product_feeds")), DEFAULT_FIELDS))


def invalid_feed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages set aside because they do not parse or hold no products."""
    prepare_session(spark)
    return invalid_feed_bodies_from(read_table(spark, tables_dir, "product_feeds"))


def run_product_feed(spark: SparkSession, feeds: DataFrame, output_dir: str,
                     fields: Sequence[str] = DEFAULT_FIELDS, default: str = MISSING) -> DataFrame:
    """The feed job: parse each body, set invalid bodies aside (written as JSON under
    ``output_dir/invalid``), write the projected records as JSON with nulls kept
    (``output_dir/products``) and return the mean price per brand computed from the written
    records."""
    json_write(invalid_feed_bodies_from(feeds), f"{output_dir}/invalid")
    return average_price_by_brand_from(write_projected(feeds, f"{output_dir}/products", fields, default))


def product_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed job over every fetched page and report mean price per brand."""
    prepare_session(spark)
    feeds = read_table(spark, tables_dir, "product_feeds")
    return run_product_feed(spark, feeds, fresh_location(spark, "product_feed"))


CATALOG_TEXTS = ["title", "description", "category", "brand", "price"]


def product_catalog_from(sightings: DataFrame) -> DataFrame:
    """The latest details of every product. ``sightings`` has ``fetch_id``, ``fetched_at``, ``position`` and
    ``record`` for every product on every page; those without an identifier are ignored.

    Each task keeps one sighting per product before anything moves, so a product that every page shows
    costs no more than any other."""
    record = F.col("record")
    details = F.struct(*[field_text(record, f).alias(f) for f in CATALOG_TEXTS], F.from_json(record["tags"], "array<string>", STRICT_JSON).alias("tags"))
    latest = F.max_by(details, F.struct("fetched_at", "fetch_id", "position"))
    return (sightings.where(record["id"].isNotNull()).groupBy(record["id"].alias("product_id"))
            .agg(latest.alias("latest"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("sightings"))
            .select("product_id", "latest.*", "first_seen", "last_seen", "sightings"))


def build_product_catalog(spark: SparkSession, pages: str, fetches: DataFrame, target_path: str, field: str = "products") -> DataFrame:
    """Build the catalogue from JSON page files and write it to ``target_path``; returns the stored table.

    Pages lie in folders named ``fetch_id=<id>`` under ``pages``; ``fetches`` tells when each was fetched
    (``fetch_id``, ``fetched_at``). A page holds its products in an array, or in one under ``field``."""
    prepare_session(spark)
    fetch_id = F.regexp_extract("source_file", r"/fetch_id=(-?\d+)/", 1).cast("bigint")
    sightings = json_records_scan(spark, pages, field).withColumn("fetch_id", fetch_id).join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    return create_table_as(product_catalog_from(sightings), target_path)
