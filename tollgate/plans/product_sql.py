"""DuckDB SQL stating what the product feed queries return, over ``product_feeds``."""

_PRODUCTS = """
WITH docs AS (
  SELECT fetch_id, source_url, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'
                THEN json_extract(body, '$.products') END AS arr
  FROM product_feeds
), elems AS (
  SELECT fetch_id, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS p
  FROM docs, range(CAST(json_array_length(arr) AS BIGINT)) r(i) WHERE arr IS NOT NULL
)
"""


def _field(f: str) -> str:
    return (f"CASE WHEN NOT json_exists(p, '$.{f}') THEN 'N/A' WHEN json_type(p, '$.{f}') = 'NULL' THEN NULL "
            f"ELSE json_extract_string(p, '$.{f}') END AS {f}")


PRODUCTS_PROJECTED = _PRODUCTS + f"SELECT fetch_id, position, {_field('brand')}, {_field('price')} FROM elems"

_PRICE = "TRY_CAST(price AS DECIMAL(38,9))"

AVERAGE_PRICE_BY_BRAND = f"""
WITH pr AS ({PRODUCTS_PROJECTED})
SELECT brand,
       CASE WHEN count({_PRICE}) = 0 THEN NULL
            ELSE sign(sum({_PRICE})) * CAST((2 * CAST(abs(sum({_PRICE})) * 1000000000 AS HUGEINT) * 100
                 + count({_PRICE}) * 1000000000) // (2 * count({_PRICE}) * 1000000000) AS DOUBLE) / 100 END AS avg_price
FROM pr GROUP BY 1 ORDER BY avg_price DESC NULLS LAST
"""

INVALID_FEED_BODIES = """
SELECT fetch_id, source_url,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_products' END AS reason,
       CAST(length(body) AS INTEGER) AS body_length
FROM product_feeds
WHERE NOT json_valid(body)
   OR NOT (json_type(body) = 'ARRAY' OR (json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.products'), '') = 'ARRAY'))
"""

PRODUCT_PRICE_HISTORY = _PRODUCTS + f"""
, sightings AS (
  SELECT json_extract_string(p, '$.id') AS product_id, {_PRICE.replace('price', "json_extract_string(p, '$.price')")} AS price,
         fetched_at, fetch_id, position
  FROM elems JOIN (SELECT DISTINCT fetch_id, fetched_at FROM product_feeds) USING (fetch_id)
), good AS (
  SELECT *, lag(price) OVER w IS DISTINCT FROM price AS changed FROM sightings
  WHERE product_id IS NOT NULL AND price IS NOT NULL WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at, fetch_id, position, price)
), numbered AS (
  SELECT *, sum(changed::INTEGER) OVER (PARTITION BY product_id ORDER BY fetched_at, fetch_id, position, price
                                        ROWS UNBOUNDED PRECEDING) AS period FROM good
), periods AS (
  SELECT product_id, CAST(period AS BIGINT) AS period, CAST(any_value(price) AS DOUBLE) AS price, min(fetched_at) AS valid_from, count(*) AS sightings
  FROM numbered GROUP BY ALL
)
SELECT product_id, period, price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, sightings
FROM periods
"""

PRODUCT_CATALOG = _PRODUCTS + f"""
, sightings AS (
  SELECT json_extract_string(p, '$.id') AS product_id, {', '.join(_field(f) for f in ("title", "description", "category", "brand", "price"))},
         CASE WHEN json_type(p, '$.tags') = 'ARRAY' THEN CAST(json_extract(p, '$.tags') AS VARCHAR[]) END AS tags, fetched_at, fetch_id, position
  FROM elems JOIN (SELECT DISTINCT fetch_id, fetched_at FROM product_feeds) USING (fetch_id)
)
SELECT product_id, title, description, category, brand, price, tags, first_seen, last_seen, sightings
FROM (
  SELECT *, min(fetched_at) OVER w AS first_seen, max(fetched_at) OVER w AS last_seen, count(*) OVER w AS sightings,
         row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) AS place
  FROM sightings WHERE product_id IS NOT NULL WINDOW w AS (PARTITION BY product_id)
) WHERE place = 1
"""
