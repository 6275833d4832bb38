"""DuckDB restatements of the place analyses (see ``geography``)."""

ZIP_CENTROIDS = """
SELECT tenant_id, geolocation_zip_code_prefix AS zip_code_prefix, CAST(count(*) AS BIGINT) AS points,
       avg(lat) AS lat, avg(lng) AS lng
FROM (SELECT *, TRY_CAST(geolocation_lat AS DOUBLE) AS lat, TRY_CAST(geolocation_lng AS DOUBLE) AS lng
      FROM (SELECT DISTINCT * FROM raw_geolocation))
WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -34
GROUP BY 1, 2"""

SELLER_CUSTOMER_DISTANCE = """
WITH cz AS (SELECT DISTINCT tenant_id, customer_id, customer_zip_code_prefix AS zip FROM (
              SELECT *, max(_loaded_at) OVER (PARTITION BY tenant_id, customer_id) AS _m FROM raw_customers)
            WHERE _loaded_at = _m),
     sz AS (SELECT DISTINCT tenant_id, seller_id, seller_zip_code_prefix AS zip FROM (
              SELECT *, max(_loaded_at) OVER (PARTITION BY tenant_id, seller_id) AS _m FROM raw_sellers)
            WHERE _loaded_at = _m),
     d AS (SELECT f.tenant_id, f.seller_id,
                  2 * 6371.0 * asin(sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
                    + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2))) AS km
           FROM fact_rows f
           LEFT JOIN cz ON cz.tenant_id = f.tenant_id AND cz.customer_id = f.customer_id
           LEFT JOIN sz ON sz.tenant_id = f.tenant_id AND sz.seller_id = f.seller_id
           LEFT JOIN zip_centroids c ON c.tenant_id = f.tenant_id AND c.zip_code_prefix = cz.zip
           LEFT JOIN zip_centroids s ON s.tenant_id = f.tenant_id AND s.zip_code_prefix = sz.zip
           WHERE f.is_delivered)
SELECT tenant_id, seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(km) AS BIGINT) AS measured,
       avg(km) AS avg_km, max(km) AS max_km
FROM d GROUP BY 1, 2"""

CANONICAL_CITY_NAMES = """
WITH p AS (
  SELECT tenant_id, customer_city AS city, customer_state AS state FROM raw_customers
  UNION ALL SELECT tenant_id, seller_city, seller_state FROM raw_sellers
  UNION ALL SELECT tenant_id, geolocation_city, geolocation_state FROM raw_geolocation),
s AS (
  SELECT tenant_id, state, strip_accents(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) AS folded,
         city, count(*) AS n
  FROM p WHERE city IS NOT NULL AND regexp_replace(city, '\\s', '', 'g') <> ''
  GROUP BY 1, 2, 3, 4)
SELECT tenant_id, state, folded, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(city, (-n, city)) AS canonical
FROM s GROUP BY 1, 2, 3"""

MODELS = {
    "zip_centroids": (ZIP_CENTROIDS, ()),
    "seller_customer_distance": (SELLER_CUSTOMER_DISTANCE, ("fact_rows", "zip_centroids")),
    "canonical_city_names": (CANONICAL_CITY_NAMES, ()),
}
