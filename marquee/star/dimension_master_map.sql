WITH members(member_type, member_id, text, line_count) AS (
    SELECT 'movie', m.id, m.title,
           (SELECT count(*) FROM ticket t JOIN showtime s ON s.id = t.showtime_id
            WHERE s.movie_id = m.id)
    FROM movie m
    UNION ALL
    SELECT 'cinema', c.id, c.name,
           (SELECT count(*) FROM ticket t JOIN showtime s ON s.id = t.showtime_id
            JOIN room r ON r.id = s.room_id WHERE r.cinema_id = c.id)
    FROM cinema c
    UNION ALL
    SELECT 'product', p.id, p.name, (SELECT count(*) FROM productusage WHERE product_id = p.id)
    FROM product p
), named AS (
    SELECT *, nullif(trim(regexp_replace(nfc_normalize(lower(text)), '[ \t\r\n]+', ' ', 'g'), ' '),
                     '') AS match_text
    FROM members
)
SELECT member_type, member_id,
       min(member_id) OVER same AS master_id,
       count(*) OVER same AS group_size,
       line_count,
       (sum(line_count) OVER same)::BIGINT AS group_line_count
FROM named
WINDOW same AS (PARTITION BY member_type, match_text, if(match_text IS NULL, member_id, NULL))
