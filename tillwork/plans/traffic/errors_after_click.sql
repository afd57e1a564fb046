SELECT DISTINCT
       click.event_id AS click_id,
       error.event_id AS error_id,
       click.device_id,
       epoch_us(error.event_ts) - epoch_us(click.event_ts) AS gap_us
FROM shop_events AS click
JOIN shop_events AS error
    ON error.device_id = click.device_id
    AND error.event_ts >= click.event_ts
    AND error.event_ts < click.event_ts + INTERVAL 1 HOUR
WHERE click.event_type = 'click' AND error.event_type = 'error'
