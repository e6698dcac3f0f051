-- A character above U+FFFF takes two UTF-16 units.
SELECT *
FROM dim_movie
WHERE length(regexp_replace(coalesce(Title, ''), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 255
  AND length(regexp_replace(coalesce(Genre, ''), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 100
