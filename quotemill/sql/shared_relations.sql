-- Relations that every SQL definition may use.
WITH raw AS (
    SELECT *,
           market_data__current_price__usd AS price,
           market_data__market_cap__usd AS cap,
           market_data__total_volume__usd AS volume,
           make_timestamp(epoch_us(loaded_at)) AS loaded_utc
    FROM raw_prices
),
keyed AS (
    SELECT *, id AS coin_id FROM raw WHERE id IS NOT NULL AND report_date IS NOT NULL
),
panel AS (
    SELECT * FROM keyed QUALIFY row_id = max(row_id) OVER (PARTITION BY coin_id, report_date)
),
raw_facts AS (
    SELECT *,
           avg(price) OVER frame AS price_moving_avg_7d,
           avg(cap) OVER frame AS cap_moving_avg_7d,
           avg(volume) OVER frame AS volume_moving_avg_7d
    FROM raw
    WINDOW frame AS (PARTITION BY id ORDER BY report_date NULLS LAST, row_id ROWS 6 PRECEDING)
),
series AS (
    SELECT *,
           lag(price) OVER coin AS lag_price_1d,
           lag(price, 7) OVER coin AS lag_price_7d,
           avg(price) OVER frame AS price_moving_avg_7d,
           lag(cap) OVER coin AS lag_cap_1d,
           lag(cap, 7) OVER coin AS lag_cap_7d,
           avg(cap) OVER frame AS cap_moving_avg_7d,
           lag(volume) OVER coin AS lag_volume_1d,
           lag(volume, 7) OVER coin AS lag_volume_7d,
           avg(volume) OVER frame AS volume_moving_avg_7d,
           lead(price) OVER coin AS next_price,
           lead(report_date) OVER coin AS next_date
    FROM panel
    WINDOW coin AS (PARTITION BY coin_id ORDER BY report_date), frame AS (coin ROWS 6 PRECEDING)
),
features AS (
    SELECT *,
           (price - lag_price_1d) / nullif(lag_price_1d, 0) AS price_diff_1d,
           (price - lag_price_7d) / nullif(lag_price_7d, 0) AS price_diff_7d,
           (price - price_moving_avg_7d) / nullif(price_moving_avg_7d, 0) AS price_diff_avg_7d,
           (cap - lag_cap_1d) / nullif(lag_cap_1d, 0) AS cap_diff_1d,
           (cap - lag_cap_7d) / nullif(lag_cap_7d, 0) AS cap_diff_7d,
           (cap - cap_moving_avg_7d) / nullif(cap_moving_avg_7d, 0) AS cap_diff_avg_7d,
           (volume - lag_volume_1d) / nullif(lag_volume_1d, 0) AS volume_diff_1d,
           (volume - lag_volume_7d) / nullif(lag_volume_7d, 0) AS volume_diff_7d,
           (volume - volume_moving_avg_7d) / nullif(volume_moving_avg_7d, 0) AS volume_diff_avg_7d,
           avg(greatest(price - lag_price_1d, 0)) OVER frame AS avg_gain,
           avg(greatest(lag_price_1d - price, 0)) OVER frame AS avg_loss,
           if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi_7d,
           if(next_price IS NULL, NULL, if(next_price <> price, (next_price > price)::INT, -1)) AS target_direction
    FROM series
    WINDOW frame AS (PARTITION BY coin_id ORDER BY report_date ROWS 6 PRECEDING)
),
day_returns AS (
    SELECT today.*, before.price AS previous_price, before.cap AS previous_cap,
           today.price / before.price - 1 AS daily_return
    FROM panel today
    JOIN panel before ON before.coin_id = today.coin_id AND before.report_date = today.report_date - 1
    WHERE today.price > 0 AND before.price > 0
),
examples AS (
    SELECT *,
           target_direction AS label,
           row_number() OVER (ORDER BY report_date, coin_id) - 1 AS row_index,
           if(row_index < count(*) OVER () * 4 // 5, 'train', 'test') AS split
    FROM features
    WHERE next_price <> price AND lag_price_7d IS NOT NULL
),
outcomes AS (
    SELECT coin_id, report_date, (next_price > price)::INT AS actual FROM series WHERE next_price <> price
),
judged AS (
    SELECT * FROM (SELECT DISTINCT * FROM logged_predictions) LEFT JOIN outcomes USING (coin_id, report_date)
),
grid_points AS (
    SELECT run_id, n_estimators, max_depth, learning_rate,
           count(accuracy)::INT AS n_folds,
           if(n_folds = 5, avg(accuracy), NULL) AS mean_accuracy,
           row_number() OVER (
               PARTITION BY run_id
               ORDER BY round(mean_accuracy, 9) DESC NULLS LAST, learning_rate, max_depth, n_estimators
           )::INT AS place
    FROM (SELECT DISTINCT * FROM cv_scores)
    GROUP BY run_id, n_estimators, max_depth, learning_rate
),
answers AS (
    SELECT *,
           EXISTS (FROM coin_lists l WHERE l.list_id = a.list_id AND l.coin_id = a.coin_id) AS is_listed,
           if(regexp_full_match(request_date, '\d\d-\d\d-\d{4}'),
              try_strptime(request_date, '%d-%m-%Y')::DATE, NULL) AS report_date,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS document
    FROM (SELECT DISTINCT * FROM price_responses) a
),
answer_values AS (
    SELECT response_id, report_date,
           list_transform(
               json_extract(document, ['$.id', '$.symbol', '$.name', '$.image.thumb', '$.image.small']),
               lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
           ) AS texts,
           list_transform(
               json_extract_string(document, [
                   '$.market_data.current_price.usd', '$.market_data.market_cap.usd',
                   '$.market_data.total_volume.usd', '$.community_data.reddit_average_posts_48h',
                   '$.community_data.reddit_average_comments_48h', '$.community_data.reddit_accounts_active_48h'
               ]),
               lambda v: if(regexp_full_match(v, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), try_cast(v AS DOUBLE), NULL)
           ) AS numbers
    FROM answers
    WHERE is_listed AND http_status = 200 AND report_date IS NOT NULL
),
flat_answers AS (
    SELECT response_id,
           texts[1] AS id, texts[2] AS symbol, texts[3] AS name, texts[4] AS image__thumb, texts[5] AS image__small,
           numbers[1] AS market_data__current_price__usd,
           numbers[2] AS market_data__market_cap__usd,
           numbers[3] AS market_data__total_volume__usd,
           numbers[4] AS community_data__reddit_average_posts_48h,
           numbers[5] AS community_data__reddit_average_comments_48h,
           numbers[6] AS community_data__reddit_accounts_active_48h,
           report_date
    FROM answer_values
    WHERE texts[1] IS NOT NULL
),
newest_answers AS (
    SELECT id, f.report_date, response_id, document
    FROM flat_answers f JOIN answers USING (response_id)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY id, f.report_date)
),
quoted_objects AS (
    SELECT id, report_date, response_id, measure, json_extract(document, '$.market_data.' || measure) AS members
    FROM newest_answers, unnest(['current_price', 'market_cap', 'total_volume']) AS measures(measure)
    WHERE json_type(members) = 'OBJECT'
),
quoted_numbers AS (
    SELECT o.id, report_date, response_id, measure, member.key AS currency, member.value ->> '$' AS written,
           if(regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), try_cast(written AS DOUBLE), NULL) AS number
    FROM quoted_objects o, json_each(members) AS member
),
quoted_measures AS (
    SELECT id, report_date, currency, response_id,
           max(number) FILTER (measure = 'current_price') AS price,
           max(number) FILTER (measure = 'market_cap') AS cap,
           max(number) FILTER (measure = 'total_volume') AS volume
    FROM quoted_numbers GROUP BY id, report_date, currency, response_id
),
currency_quotes AS (
    SELECT *, if(price > 0, price, NULL)
                  / max(price) FILTER (currency = 'usd' AND price > 0) OVER (PARTITION BY response_id) AS per_usd
    FROM quoted_measures
)
