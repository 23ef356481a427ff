"""DuckDB SQL equivalents of the property register reports, run against the raw tables."""

_CITIES = "('LONDON', 'BIRMINGHAM', 'MANCHESTER', 'LIVERPOOL', 'LEEDS')"

PROPERTY_MODEL_INPUT = f"""
SELECT line_id, if(town_city = 'LONDON', 'London', 'Non_London') AS region, transaction_id, price, transfer_date,
       property_type, old_new, tenure, town_city, split_part(postcode, ' ', 1) AS location,
       date_trunc('month', transfer_date)::DATE AS transfer_month
FROM property_transfers
WHERE town_city IN {_CITIES} AND price IS NOT NULL AND transfer_date IS NOT NULL
      AND postcode || property_type || old_new || tenure IS NOT NULL"""

PROPERTY_SCREENING_SHARDS = f"""
SELECT line_id, transaction_id, price, town_city, shard,
       row_number() OVER (PARTITION BY shard ORDER BY line_id) AS shard_row
FROM (SELECT *, least((row_number() OVER (ORDER BY line_id) - 1) // nullif(count(*) OVER () // 25, 0) + 1,
                      25)::INTEGER AS shard
      FROM property_transfers WHERE town_city IN {_CITIES})"""

_REGISTER_COLUMNS = """transaction_id price transfer_date postcode property_type old_new tenure paon saon street
                       locality town_city district county ppd_category record_status""".split()
PROPERTY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct FROM property_transfers WHERE {condition}"""
    for scope, condition in (("all", "true"), ("urban", f"town_city IN {_CITIES}"))
    for name in _REGISTER_COLUMNS
)

TOWN_DIRECTORY = f"""
SELECT town_city, (row_number() OVER (ORDER BY min(line_id)))::INTEGER AS seen_order, count(*) AS n_rows,
       count(DISTINCT transaction_id) AS n_transactions, avg(price) AS mean_price,
       CASE WHEN town_city IN {_CITIES} THEN 'kept'
            WHEN upper(trim(town_city, ' ')) IN {_CITIES} THEN 'near_miss' ELSE 'dropped' END AS screening
FROM property_transfers WHERE town_city IS NOT NULL GROUP BY town_city"""

CURRENT_REGISTER = """
SELECT transaction_id, * EXCLUDE (transaction_id) FROM property_transfers
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY release_month DESC, line_id DESC) = 1
        AND record_status != 'D'"""

PROPERTY_PRICE_INDEX = f"""
WITH RECURSIVE segments AS (
    SELECT town_city, property_type, split_part(postcode, ' ', 1) AS location, year(transfer_date)::INTEGER AS y,
           count(*) AS n, avg(price) AS mean
    FROM ({CURRENT_REGISTER})
    WHERE price > 0 AND town_city || postcode || property_type IS NOT NULL AND transfer_date IS NOT NULL GROUP BY ALL),
years AS (
    SELECT town_city, y, sum(now.n)::BIGINT AS n_sales, count(old.n) AS n_segments,
           sum(old.n * now.mean) / sum(old.n * old.mean) AS price_ratio
    FROM segments now
    LEFT JOIN (SELECT * REPLACE (y + 1 AS y) FROM segments) old USING (town_city, property_type, location, y)
    GROUP BY ALL),
chained AS (
    SELECT *, y AS base_year, 100::DOUBLE AS price_index FROM years WHERE n_segments = 0
    UNION ALL SELECT years.*, base_year, price_index * years.price_ratio FROM years
    JOIN chained ON years.town_city = chained.town_city AND years.y = chained.y + 1 AND years.n_segments > 0)
SELECT * RENAME (y AS transfer_year) FROM chained"""

CATEGORY_INDEX = f"""
SELECT *, (row_number() OVER (own ORDER BY n_rows DESC, category) - 1)::INTEGER AS category_index,
       row_number() OVER (own ORDER BY n_rows DESC, category) = count(*) OVER own AS is_dropped
FROM (SELECT region, column_name, category, count(*) AS n_rows
      FROM (SELECT region, unnest(['town_city', 'property_type', 'old_new', 'tenure']) AS column_name,
                   unnest([town_city, property_type, old_new, tenure]) AS category
            FROM ({PROPERTY_MODEL_INPUT}))
      WHERE region != 'London' OR column_name != 'town_city' GROUP BY ALL)
WINDOW own AS (PARTITION BY region, column_name)"""

FEATURE_VECTORS = f"""
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY region, location) AS location_frequency FROM ({PROPERTY_MODEL_INPUT})),
slots AS (
    SELECT line_id, list_position(['town_city', '', 'property_type', 'old_new', 'tenure'], column_name) AS block,
           category_index AS slot, ([town_city, '', property_type, old_new, tenure][block] = category)::DOUBLE AS x
    FROM sales JOIN ({CATEGORY_INDEX}) USING (region) WHERE NOT is_dropped
    UNION ALL
    SELECT line_id, 2, unnest([0, 1, 2]), unnest([location_frequency, month(transfer_date), year(transfer_date)])
    FROM sales)
SELECT line_id, region, price, location_frequency, list(x ORDER BY block, slot) AS features
FROM sales JOIN slots USING (line_id) GROUP BY ALL"""

BASELINE_PRICE_RMSE = f"""
SELECT region, year(transfer_date)::INTEGER AS transfer_year, count(*) AS n_rows, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT *, price - avg(price) OVER (PARTITION BY town_city, property_type ORDER BY year(transfer_date)
                                         RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS miss
      FROM ({PROPERTY_MODEL_INPUT}))
GROUP BY ALL"""

MODEL_RUN_COMPARISON = """
SELECT run_id, location_name, dataset_size, model, cluster_label, rmse, duration_s,
       (rmse - min(rmse) OVER ()) / nullif(max(rmse) OVER () - min(rmse) OVER (), 0) AS scaled_overall,
       if(model || location_name IS NULL, NULL,
          (rmse - min(rmse) OVER own) / nullif(max(rmse) OVER own - min(rmse) OVER own, 0)) AS scaled_in_group,
       if(is_mid_size, avg(rmse) FILTER (is_mid_size) OVER own, NULL) AS mid_size_mean_rmse
FROM (SELECT * REPLACE (if(isfinite(rmse), rmse, NULL) AS rmse),
             model IS NOT NULL AND location_name = 'Non_London' AND dataset_size IN ('25%', '50%') AS is_mid_size
      FROM model_runs)
WINDOW own AS (PARTITION BY model, location_name)"""

CLUSTER_DURATION_TABLE = """
SELECT model, location_name, dataset_size, sum(n)::BIGINT AS n_runs,
       max(seconds) FILTER (size = 1) AS solo_s, max(seconds) FILTER (size = 2) AS pool2_s,
       max(seconds) FILTER (size = 3) AS pool4_s, max(seconds) FILTER (size = 4) AS pool6_s,
       solo_s / nullif(pool6_s, 0) AS speedup,
       first(cluster_label ORDER BY seconds, size) FILTER (seconds IS NOT NULL) AS fastest,
       first(cluster_label ORDER BY miss, size) FILTER (miss IS NOT NULL) AS most_accurate
FROM (SELECT model, location_name, dataset_size, cluster_label,
             list_position(['solo', 'pool2', 'pool4', 'pool6'], cluster_label) AS size, count(*) AS n,
             avg(duration_s) FILTER (isfinite(duration_s)) AS seconds, avg(rmse) FILTER (isfinite(rmse)) AS miss
      FROM model_runs WHERE model || location_name || dataset_size IS NOT NULL GROUP BY ALL)
WHERE size IS NOT NULL GROUP BY model, location_name, dataset_size"""
