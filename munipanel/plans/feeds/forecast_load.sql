SELECT
    response_id, item_no, city, fetched_at,
    make_timestamp(((block ->> 'dt')::DOUBLE * 1e6)::BIGINT) AS forecast_at,
    (block ->> '$.main.temp')::DOUBLE AS temp,
    (block ->> '$.main.humidity')::DOUBLE::INTEGER AS humidity,
    (block ->> '$.wind.speed')::DOUBLE AS wind_speed,
    (block ->> 'pop')::DOUBLE AS rain_chance,
    block ->> '$.weather[0].main' AS sky
FROM (
    SELECT
        response_id, city, fetched_at, (generate_subscripts(blocks, 1) - 1)::INTEGER AS item_no, unnest(blocks) AS block
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.list[*]') AS blocks FROM forecast_responses
    )
)
