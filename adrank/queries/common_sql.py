"""Common table expressions (CTEs) shared by the SQL queries."""

from adrank.queries.defaults import FIRST_DAY, LAST_DAY

# Event date of a log row, or null if the value is invalid or has a non-midnight time.
EVENT_DATE_EXPR = r"""
CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([T ]00:00:00)?') AND date >= '0001'
     THEN try_cast(left(date, 10) AS DATE) END"""

# Filtered rows of both logs, their daily counts, and both rankings over the reporting period.
LOG_CTES = f"""
active AS (SELECT DISTINCT advertiser_id FROM advertisers WHERE advertiser_id <> ''),
dated_ads AS (
    SELECT * FROM (
        SELECT {EVENT_DATE_EXPR} AS date, nullif(advertiser_id, '') AS advertiser_id,
               nullif(product_id, '') AS product_id, nullif(type, '') AS type, received_at
        FROM ads_views)
    WHERE date IS NOT NULL),
dated_views AS (
    SELECT * FROM (
        SELECT {EVENT_DATE_EXPR} AS date, nullif(advertiser_id, '') AS advertiser_id,
               nullif(product_id, '') AS product_id, received_at
        FROM product_views)
    WHERE date IS NOT NULL),
ad_rows AS (SELECT * FROM dated_ads SEMI JOIN active USING (advertiser_id)),
view_rows AS (SELECT * FROM dated_views SEMI JOIN active USING (advertiser_id)),
ad_counts AS (
    SELECT date, advertiser_id, product_id,
           count(*) FILTER (type = 'click') AS click,
           count(*) FILTER (type = 'impression') AS impression,
           coalesce(click / nullif(impression, 0), 0) AS ctr
    FROM ad_rows
    WHERE product_id IS NOT NULL AND type IN ('click', 'impression')
    GROUP BY date, advertiser_id, product_id),
view_counts AS (
    SELECT date, advertiser_id, product_id, count(*) AS views
    FROM view_rows WHERE product_id IS NOT NULL GROUP BY ALL),
best_by_ctr AS (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                                 ORDER BY ctr DESC, product_id)::INT AS rank
    FROM ad_counts WHERE ctr > 0),
best_by_views AS (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                                 ORDER BY views DESC, product_id)::INT AS rank
    FROM view_counts),
days AS (
    SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
           AS date),
ctr_ranking AS (
    SELECT * EXCLUDE (rank) FROM best_by_ctr SEMI JOIN days USING (date) WHERE rank <= 20
    UNION ALL
    SELECT date, advertiser_id, '-', 0, 0, 0
    FROM (SELECT * FROM days, active) ANTI JOIN best_by_ctr USING (date, advertiser_id)),
view_ranking AS (
    SELECT * EXCLUDE (rank) FROM best_by_views SEMI JOIN days USING (date) WHERE rank <= 20
    UNION ALL
    SELECT date, advertiser_id, '-', 0 FROM view_rows SEMI JOIN days USING (date)
    GROUP BY date, advertiser_id HAVING count(product_id) = 0),
rankings AS (
    SELECT 'TOP_CTR' AS model, * FROM ctr_ranking
    UNION ALL BY NAME
    SELECT 'TOP_PRODUCT' AS model, * FROM view_ranking)"""

# Union of both result tables, their lists, and product ranks excluding placeholders.
STORED_CTES = """
stored AS (
    SELECT 'TOP_CTR' AS model, * FROM stored_top_ctr
    UNION ALL BY NAME
    SELECT 'TOP_PRODUCT' AS model, * FROM stored_top_product),
stored_lists AS (
    SELECT model, date, advertiser_id,
           list(product_id ORDER BY coalesce(ctr, views) DESC NULLS LAST, product_id)
               AS recommendations
    FROM stored GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY model, date, advertiser_id
                                 ORDER BY coalesce(ctr, views) DESC NULLS LAST, product_id)::INT
                  AS rank
    FROM stored WHERE product_id <> '-')"""

# Ranking statistics. The enclosing query must provide the rankings as "stored".
STATS_CTES = """
product_sets AS (
    SELECT date, advertiser_id, list(product_id ORDER BY product_id) AS products
    FROM stored WHERE model = 'TOP_CTR' GROUP BY ALL),
day_pairs AS (
    SELECT today.*, tomorrow.products AS next_products
    FROM product_sets today LEFT JOIN product_sets tomorrow
      ON tomorrow.advertiser_id = today.advertiser_id AND tomorrow.date = today.date + 1),
change_counts AS (
    SELECT advertiser_id, count(*) AS list_days, max(date) AS last_date,
           count(*) FILTER (products IS DISTINCT FROM next_products) AS changes
    FROM day_pairs GROUP BY ALL),
changers AS (
    SELECT advertiser_id, changes FROM change_counts ORDER BY changes DESC, advertiser_id LIMIT 5),
figures AS (
    SELECT (SELECT count(DISTINCT advertiser_id) FROM stored) AS total_advertisers,
           (SELECT coalesce(list(changers ORDER BY changes DESC, advertiser_id), []) FROM changers)
               AS top_changers,
           (SELECT count(*) - count(DISTINCT (date, advertiser_id, product_id)) FROM stored)
               AS model_matches)"""

# Aggregate expressions that collect a model's rows into an array of history records.
CTR_RECORDS_EXPR = """
coalesce(list(struct_pack(date, product_id, click, impression, ctr)
              ORDER BY date DESC, ctr DESC NULLS LAST, product_id)
         FILTER (model = 'TOP_CTR'), [])"""
VIEW_RECORDS_EXPR = """
coalesce(list(struct_pack(date, product_id, views)
              ORDER BY date DESC, views DESC NULLS LAST, product_id)
         FILTER (model = 'TOP_PRODUCT'), [])"""

# Pending snapshot lines for both models, excluding files with any null or empty key.
VALID_LINES_CTE = """
sound_lines AS (
    SELECT * FROM (
        SELECT 'TOP_CTR' AS model, * FROM ctr_snapshots
        UNION ALL BY NAME
        SELECT 'TOP_PRODUCT' AS model, * FROM product_snapshots)
    QUALIFY bool_and(coalesce(date IS NOT NULL AND advertiser_id <> '' AND product_id <> '', false))
            OVER (PARTITION BY model, snapshot_id))"""
