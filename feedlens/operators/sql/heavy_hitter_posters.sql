-- Posters holding at least 1% of the cleaned pin rows that have a poster name, with their exact share.
WITH named AS (SELECT poster_name FROM clean_pin WHERE poster_name IS NOT NULL),
per_poster AS (SELECT poster_name, count(*) AS n FROM named GROUP BY 1)
SELECT poster_name, CAST(n AS DOUBLE) / (SELECT count(*) FROM named) AS share
FROM per_poster
WHERE CAST(n AS DOUBLE) / (SELECT count(*) FROM named) >= 0.01
