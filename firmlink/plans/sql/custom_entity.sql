WITH offices AS (
    SELECT *, element ->> 'office_code' AS office_code, list_transform(
        json_extract(element, ['$.floor_area', '$.geo.lat', '$.geo.lon']),
        lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END) AS numbers
    FROM objects WHERE source = 'log' AND topic = 'offices'
)
SELECT company_id, office_code, element ->> 'city' AS city, numbers[1] AS floor_area, numbers[2] AS lat, numbers[3] AS lon
FROM offices WHERE company_id IS NOT NULL AND office_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id, office_code ORDER BY partition_no DESC, offset_no DESC, element_no DESC) = 1
