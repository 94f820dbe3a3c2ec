-- Every message with its fields, and the reason if it is malformed.
WITH grammar AS (
    SELECT '^[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)'
           || '(?:[eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*\z' AS number
), split AS (
    SELECT *, string_split(nullif(rtrim(payload, ','), ''), ',') AS fields FROM ad_messages
), typed AS (
    SELECT *, coalesce(len(fields), 0)::INT AS field_count,
           try_cast(rtrim(regexp_extract(fields[1], number, 1), 'fFdD') AS DOUBLE) AS stamp,
           try_cast(rtrim(regexp_extract(fields[5], number, 1), 'fFdD') AS FLOAT) AS share
    FROM split, grammar
)
SELECT *, CASE WHEN field_count < 4 THEN 'too_few_fields'
               WHEN stamp IS NULL OR isnan(stamp) OR abs(stamp) >= pow(2, 63) THEN 'bad_timestamp'
               WHEN field_count > 4 AND share IS NULL THEN 'bad_watched' END AS reject_reason
FROM typed
