WITH searched AS (
    SELECT word, count(DISTINCT event_id) AS search_count
    FROM shop_events,
         unnest(regexp_extract_all(lower(search_text), '[\pL\pM\pN]+')) AS words(word)
    WHERE event_type = 'search'
    GROUP BY word
),
texts AS (
    SELECT product_id,
           regexp_extract_all(lower(concat_ws(' ', title, blurb)), '[\pL\pM\pN]+') AS words
    FROM products
),
catalogue AS (SELECT count(*) AS size, sum(len(words)) / count(*) AS mean_length FROM texts),
postings AS (
    SELECT product_id, length, word, count(*) AS mentions
    FROM (SELECT product_id, len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY ALL
),
matches AS (
    SELECT word,
           product_id,
           mentions * 2.2e0 / (mentions + 1.2e0 * (0.25e0 + 0.75e0 * length / mean_length))
               AS weight,
           count(*) OVER (PARTITION BY word) AS holders,
           row_number() OVER (PARTITION BY word ORDER BY weight DESC, product_id) AS place,
           size
    FROM postings, catalogue
    QUALIFY place <= 3
)
SELECT word,
       search_count,
       coalesce(holders, 0) AS product_count,
       place::INT AS place,
       product_id,
       ln(1 + (size - holders + 0.5e0) / (holders + 0.5e0)) * weight AS score
FROM searched
LEFT JOIN matches USING (word)
