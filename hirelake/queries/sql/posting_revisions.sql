WITH compared AS (
    SELECT source_platform, source_id, fetched_at, arrival,
        [company_name, description_raw, location_city, epoch_us(posted_at)::VARCHAR,
            salary_max::VARCHAR, salary_min::VARCHAR, title_raw] AS tracked
    FROM {{validated: {{records}}}}
    WHERE accepted
), marked AS (
    SELECT *, lag(tracked) OVER in_time AS before, row_number() OVER in_time AS place,
        count(*) OVER (PARTITION BY source_platform, source_id) AS total
    FROM compared
    WINDOW in_time AS (PARTITION BY source_platform, source_id ORDER BY fetched_at, arrival)
)
SELECT source_platform, source_id, (row_number() OVER in_time)::INTEGER AS version,
    arrival AS first_arrival, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to,
    coalesce(lead(place) OVER in_time, total + 1) - place AS sightings,
    list_filter(
        ['company_name', 'description_raw', 'location_city', 'posted_at', 'salary_max', 'salary_min',
            'title_raw'],
        lambda name, i: place > 1 AND tracked[i] IS DISTINCT FROM before[i]) AS changed_columns
FROM marked
WHERE tracked IS DISTINCT FROM before
WINDOW in_time AS (PARTITION BY source_platform, source_id ORDER BY place)
