WITH split AS (
    SELECT row_id,
           [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS fields
    FROM payment_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){5}')
),
payments AS (
    FROM split
    WHERE fields[1] <> ''
        AND regexp_full_match(fields[2], '[0-9]{1,18}')
        AND strftime(try_strptime(fields[3], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[3]
        AND fields[3] NOT LIKE '0000%'
        AND regexp_full_match(fields[4], '-?[0-9]{1,12}\.[0-9]{2}')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY fields[1])
),
paid AS (
    SELECT fields[2]::BIGINT AS order_id,
           count(*) AS payments,
           sum(fields[4]::DECIMAL(18, 2) * 100) AS cents
    FROM payments
    GROUP BY ALL
),
states AS (
    SELECT order_id, op, if(op = 'D' OR status = 'cancelled', 0, total_cents) AS owed_cents
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id,
       owed_cents,
       coalesce(payments, 0) AS payment_count,
       coalesce(cents, 0)::BIGINT AS paid_cents,
       CASE WHEN op IS NULL THEN 'no_order'
            WHEN owed_cents IS NULL THEN 'no_total'
            WHEN paid_cents = owed_cents THEN 'settled'
            WHEN paid_cents > owed_cents THEN 'refund_due'
            WHEN payment_count = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS verdict
FROM states
FULL JOIN paid USING (order_id)
