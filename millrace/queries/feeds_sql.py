"""DuckDB reference SQL for the feed queries. Nutrition loads are omitted because DuckDB cannot read XML."""

from millrace.queries.shared_sql import json_array_elements, try_parse_json

PET_ROWS = rf"""
WITH listed AS (
    SELECT file_id, json_extract({try_parse_json("body")}, '$.pets[*]') AS pets
    FROM pet_files WHERE json_type({try_parse_json("body")}, '$.pets') = 'ARRAY'
), pets AS (
    SELECT file_id, generate_subscripts(pets, 1)::INT AS pet_no, unnest(pets) AS pet FROM listed
), typed AS (
    SELECT *, pet->>'birthYear' AS year_text,
        CASE WHEN regexp_full_match(year_text, '[+-]?\d+') THEN try_cast(year_text AS INT) END AS year
    FROM pets
)
SELECT file_id, pet_no, pet->>'name' AS name, pet->>'species' AS species,
    json_extract(pet, '$.favFoods')::VARCHAR AS favfoods, year AS birthyear, pet->>'photo' AS photo
FROM typed
QUALIFY bool_and(json_type(pet) = 'OBJECT' AND (year_text IS NULL OR year IS NOT NULL))
    OVER (PARTITION BY file_id)
"""

PETS = f"SELECT name, species, favfoods, birthyear, photo FROM ({PET_ROWS})"

FAVOURITE_FOODS = f"""
WITH listed AS (
    SELECT file_id, pet_no, species, unnest({json_array_elements("favfoods")}) AS item FROM ({PET_ROWS})
), liked AS (
    SELECT DISTINCT file_id, pet_no, lower(trim(species, ' ')) AS species,
        lower(trim(item->>'$', ' ')) AS food
    FROM listed WHERE json_type(item) = 'VARCHAR'
)
SELECT species, row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, food)::INT AS place,
    food, count(*) AS pets
FROM liked WHERE food <> '' GROUP BY species, food QUALIFY place <= 3
"""

FILES_MANIFEST = """
SELECT feed, file_id, strlen(body) AS byte_count, sha256(body) AS digest,
    CASE WHEN body IS NOT NULL THEN
        first_value(file_id) OVER (PARTITION BY feed, body ORDER BY fetched_at, file_id)
    END AS first_file_id
FROM (SELECT 'pets' AS feed, * FROM pet_files UNION ALL SELECT 'nutrition', * FROM nutrition_files)
"""
