-- Faulty times per upload.
WITH texts AS (
    SELECT upload_date, nullif(trim(rental_start_time, ' '), '') AS start_text,
        nullif(trim(rental_end_time, ' '), '') AS end_text,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?' AS form
    FROM rental_uploads
),
times AS (
    SELECT *,
        try_cast(if(regexp_full_match(start_text, form) AND start_text >= '0001', start_text, NULL) AS TIMESTAMP)
            AS started,
        try_cast(if(regexp_full_match(end_text, form) AND end_text >= '0001', end_text, NULL) AS TIMESTAMP)
            AS ended
    FROM texts
)
SELECT upload_date, count(*) AS row_count,
    count(*) FILTER (start_text IS NULL) AS missing_start,
    count(start_text) - count(started) AS unreadable_start,
    count(*) FILTER (end_text IS NULL) AS missing_end,
    count(end_text) - count(ended) AS unreadable_end,
    count(*) FILTER (ended < started) AS end_before_start,
    count(*) - count(*) FILTER (ended >= started) AS failed_rows
FROM times GROUP BY ALL
