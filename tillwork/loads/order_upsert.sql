SELECT order_id, change_id, changed_ts, account_id, status, total_cents, note
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
