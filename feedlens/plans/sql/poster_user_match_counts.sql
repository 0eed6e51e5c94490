-- Rows on each side of the poster-name to user-name match, and the pairs they form.
WITH p AS (SELECT poster_name AS name, count(*) AS pin_rows FROM clean_pin WHERE poster_name IS NOT NULL GROUP BY 1),
     u AS (SELECT user_name AS name, count(*) AS user_rows FROM clean_user WHERE user_name IS NOT NULL GROUP BY 1)
SELECT p.name, pin_rows, user_rows, pin_rows * user_rows AS pairs FROM p JOIN u ON p.name = u.name
