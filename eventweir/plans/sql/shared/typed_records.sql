-- From "texts", which holds each typed field as text in a column that ends in _text.
readings AS (
    SELECT *,
        if(regexp_full_match(user_text, '[+-]?\d+'), TRY_CAST(user_text AS INT), NULL)::BIGINT
            AS user_id,
        if(regexp_full_match(product_text, '[+-]?\d+'), TRY_CAST(product_text AS INT), NULL)::BIGINT
            AS product_id,
        if(regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
           TRY_CAST(price_text AS DOUBLE), NULL) AS price,
        regexp_extract(time_text,
            '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
            ['day', 'clock', 'sign', 'hours', 'minutes']) AS t
    FROM texts),
timed AS (
    SELECT * EXCLUDE (t),
        TRY_CAST(trim(t.day || ' ' || t.clock) AS TIMESTAMP) - to_minutes(
            coalesce(TRY_CAST(t.hours AS INT) * 60 + TRY_CAST(t.minutes AS INT), 0)
            * if(t.sign = '-', -1, 1)) AS event_timestamp
    FROM readings),
records AS (
    SELECT * REPLACE ({{money}} AS price),
        CASE WHEN user_text IS NOT NULL AND user_id IS NULL THEN 'bad_user_id'
             WHEN product_text IS NOT NULL AND product_id IS NULL THEN 'bad_product_id'
             WHEN price_text IS NOT NULL AND timed.price IS NULL THEN 'bad_price'
             WHEN time_text IS NOT NULL AND event_timestamp IS NULL THEN 'bad_timestamp'
        END AS bad_cell
    FROM timed)
