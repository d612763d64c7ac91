-- FX staging table: one typed row per (base, quote currency, reported date); the latest fetch wins.
WITH docs AS (
    SELECT file_path, file_modified, jsontext::JSON AS doc
    FROM fx_landing
    WHERE json_valid(jsontext)
),
entries AS (
    SELECT file_path, file_modified, doc,
           doc->>'uploaded_at' AS uploaded_text,
           doc->'data'->>'base' AS base_currency,
           doc->'data'->>'timestamp' AS epoch_text,
           unnest(json_keys(doc, '$.data.rates')) AS quote_currency
    FROM docs
    WHERE json_type(doc, '$.data.rates') = 'OBJECT'
),
typed AS (
    SELECT
        file_path, file_modified, base_currency, quote_currency,
        CASE WHEN regexp_full_match(uploaded_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_STRPTIME(uploaded_text, '%Y-%m-%d %H:%M:%S') END AS uploaded_at,
        CASE WHEN regexp_full_match(doc->'data'->'rates'->>quote_currency, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(doc->'data'->'rates'->>quote_currency AS DECIMAL(16,8)) END AS fx_rate,
        CASE WHEN regexp_full_match(epoch_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TIMESTAMP '1970-01-01 00:00:00'
                  + to_microseconds(CAST(TRY_CAST(epoch_text AS DECIMAL(20,6)) * 1000000 AS BIGINT)) END AS reported_at
    FROM entries
)
SELECT
    md5(concat_ws('-', coalesce(base_currency, '_null_'), coalesce(quote_currency, '_null_'),
                  coalesce(CAST(reported_at AS DATE)::VARCHAR, '_null_'))) AS fx_rate_id,
    uploaded_at,
    base_currency,
    quote_currency,
    fx_rate,
    reported_at,
    CAST(reported_at AS DATE) AS reported_date
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY fx_rate_id
    ORDER BY uploaded_at DESC NULLS LAST, reported_at DESC NULLS LAST, file_modified DESC, file_path DESC
) = 1
