WITH appearances AS (
    SELECT event_type, field.key AS name, min(arrived_at) AS valid_from
    FROM (SELECT event_type, arrived_at, unnest(map_entries(types)) AS field FROM checked_lines WHERE valid)
    WHERE field.value <> 'NULL'
    GROUP BY ALL
)
SELECT event_type, (row_number() OVER history)::INTEGER AS version_no, valid_from,
       list(name ORDER BY name) AS added_fields, (sum(count(*)) OVER history)::INTEGER AS field_count
FROM appearances
GROUP BY event_type, valid_from
WINDOW history AS (PARTITION BY event_type ORDER BY valid_from)
