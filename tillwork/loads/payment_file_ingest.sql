WITH split AS (
    SELECT row_id,
           line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){5}') AS well_formed,
           [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM payment_lines
),
judged AS (
    SELECT row_id,
           fields,
           try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS paid_at,
           CASE WHEN line_text IN ('', 'payment_ref,order_id,paid_at,amount,memo') THEN 'skipped'
                WHEN NOT well_formed THEN 'bad_shape'
                WHEN fields[1] <> ''
                    AND regexp_full_match(fields[2], '[0-9]{1,18}')
                    AND strftime(paid_at, '%Y-%m-%d %H:%M:%S') = fields[3]
                    AND year(paid_at) > 0
                    AND regexp_full_match(fields[4], '-?[0-9]{1,12}\.[0-9]{2}') THEN NULL
                ELSE 'bad_value' END AS fault
    FROM split
)
SELECT row_id,
       if(row_id = max(row_id) OVER (PARTITION BY fields[1]), 'loaded', 'superseded') AS verdict,
       fields[1] AS payment_ref,
       fields[2]::BIGINT AS order_id,
       paid_at,
       (fields[4]::DECIMAL(18, 2) * 100)::BIGINT AS amount_cents,
       nullif(fields[5], '') AS memo
FROM judged
WHERE fault IS NULL
UNION ALL BY NAME
SELECT row_id, fault AS verdict FROM judged WHERE fault IS NOT NULL
