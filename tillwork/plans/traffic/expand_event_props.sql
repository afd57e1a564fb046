WITH parsed AS (
    SELECT DISTINCT event_id, try_cast(props AS JSON) AS doc FROM shop_events
),
members AS (
    SELECT event_id,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           doc -> '$.campaign' AS campaign,
           doc -> '$.position' AS pos,
           doc -> '$.client.os' AS os,
           doc -> '$.client.build' AS build,
           doc -> '$.flags' AS flags
    FROM parsed
)
SELECT event_id,
       is_object,
       CASE WHEN json_type(campaign) = 'VARCHAR' THEN campaign ->> '$' END AS campaign,
       CASE WHEN json_type(pos) LIKE '%BIGINT' THEN try_cast(pos AS BIGINT) END AS list_position,
       CASE WHEN json_type(os) = 'VARCHAR' THEN os ->> '$' END AS client_os,
       CASE WHEN json_type(build) LIKE '%BIGINT' THEN try_cast(build AS BIGINT) END AS client_build,
       CASE WHEN json_type(flags) = 'ARRAY' THEN [
           CASE WHEN json_type(flag) = 'VARCHAR' THEN flag ->> '$' END
           FOR flag IN json_extract(flags, '$[*]')
       ] END AS flags
FROM members
