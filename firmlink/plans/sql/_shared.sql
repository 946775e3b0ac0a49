-- Views that the statements in this folder share. DuckDB evaluates only those that one uses.
WITH
-- Every message once, and every file, as text. Messages may hold raw control characters in strings.
batch_texts AS (
    SELECT 'log' AS source, topic, partition_no, offset_no, sent_at, payload,
           array_to_string(list_transform(
               regexp_extract_all(try(decode(payload)), '(?s)"(?:[^"\\]|\\.)*"|[^"]+|"'),
               lambda token: CASE
                   WHEN token[1] = '"' AND regexp_matches(token, '[\x00-\x1f]') THEN array_to_string(list_transform(
                       regexp_extract_all(token, '(?s)\\.|.'),
                       lambda c: CASE WHEN unicode(c) < 32 THEN printf('\u%04x', unicode(c)) ELSE c END), '')
                   ELSE token END), '') AS text
    FROM (SELECT DISTINCT * FROM topic_messages)
    UNION ALL
    SELECT 'files', entity, 0, file_id, NULL, NULL, file_text FROM change_files
),
-- DuckDB accepts trailing commas, NaN and Infinity, which JSON does not.
batches AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
                      regexp_replace(text, '(?s)"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                  THEN text::JSON END AS document
        FROM batch_texts)
),
elements AS (
    SELECT source, topic, partition_no, offset_no, sent_at,
           (generate_subscripts(elements, 1) - 1)::INT AS element_no, unnest(elements) AS element
    FROM batches
),
-- Ids and headcounts count only if they are JSON integers of 64 bits.
objects AS (
    SELECT * EXCLUDE (numbers),
           CASE WHEN topic <> 'acq_companies' THEN numbers[1] END AS company_id,
           CASE WHEN topic = 'companies' THEN element ->> 'company_name' END AS company_name,
           CASE WHEN topic = 'companies' THEN numbers[2] END AS headcount,
           CASE WHEN topic = 'acq_companies' THEN numbers[3] END AS parent_company_id,
           CASE WHEN topic = 'acq_companies' THEN numbers[4] END AS acquired_company_id,
           CASE WHEN topic = 'acq_companies' AND json_type(element, 'merged_into_parent_company') = 'BOOLEAN'
                THEN (element ->> 'merged_into_parent_company') = 'true' END AS merged_into_parent_company,
           CASE WHEN topic = 'persons' THEN numbers[5] END AS person_id,
           CASE WHEN topic = 'persons' THEN element ->> 'employment_title' END AS employment_title,
           CASE WHEN topic = 'persons' THEN element ->> 'start_date' END AS start_date,
           CASE WHEN topic = 'persons' THEN element ->> 'end_date' END AS end_date
    FROM (
        SELECT *, list_transform(
            json_extract(element, ['company_id', 'headcount', 'parent_company_id', 'acquired_company_id', 'person_id']),
            lambda v: CASE WHEN regexp_full_match(v::VARCHAR, '-?\d+') THEN try_cast(v::VARCHAR AS BIGINT) END) AS numbers
        FROM elements WHERE json_type(element) = 'OBJECT')
),
log_days AS (
    SELECT text, try_cast(text[:10] AS DATE) AS day
    FROM (SELECT DISTINCT unnest([start_date, end_date]) AS text FROM objects)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text >= '0001'
),
judged_objects AS (
    SELECT o.*, s.day AS start_day, e.day AS end_day,
           CASE topic WHEN 'companies' THEN 'Organization' WHEN 'acq_companies' THEN 'Subsidiary' ELSE 'Person' END AS label,
           CASE WHEN CASE topic WHEN 'companies' THEN company_id IS NULL
                                WHEN 'persons' THEN company_id IS NULL OR person_id IS NULL
                                ELSE parent_company_id IS NULL OR acquired_company_id IS NULL END THEN 'null_key'
                WHEN end_date IS NOT NULL AND e.day IS NULL THEN 'bad_end_date' END AS reason
    FROM objects o LEFT JOIN log_days s ON s.text = start_date LEFT JOIN log_days e ON e.text = end_date
    WHERE topic IN ('companies', 'acq_companies', 'persons')
),
valid_objects AS (
    SELECT *, row_number() OVER (ORDER BY partition_no, offset_no, element_no) AS seq
    FROM judged_objects WHERE reason IS NULL
),
log_records AS (SELECT * FROM valid_objects WHERE source = 'log'),
last_filed_companies AS (
    SELECT * FROM valid_objects WHERE source = 'files' AND topic = 'companies'
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY seq DESC) = 1
),

-- The two batch loads.
loads AS (FROM (VALUES (1, TIMESTAMPTZ '2024-02-01 06:00:00+00'), (2, TIMESTAMPTZ '2024-02-01 18:00:00+00')) v(load_no, loaded_at)),
company_records AS (
    FROM (SELECT *, 1 AS load_no FROM companies UNION ALL SELECT *, 2 FROM company_updates) JOIN loads USING (load_no)
    WHERE company_id IS NOT NULL
),
acquisition_records AS (
    FROM (SELECT *, 1 AS load_no FROM acquisitions UNION ALL SELECT *, 2 FROM acquisition_updates) JOIN loads USING (load_no)
    WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL
),
employment_rows AS (SELECT *, 1 AS load_no FROM employments UNION ALL SELECT *, 2 FROM employment_updates),
load_days AS (
    SELECT text, try_cast(text[:10] AS DATE) AS day
    FROM (SELECT DISTINCT unnest([start_date, end_date]) AS text FROM employment_rows)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text >= '0001'
),
dated_employments AS (
    SELECT r.*, loaded_at, s.day AS start_day, e.day AS end_day, coalesce(e.day < DATE '2024-02-01', false) AS ended
    FROM employment_rows r JOIN loads USING (load_no)
    LEFT JOIN load_days s ON s.text = start_date LEFT JOIN load_days e ON e.text = end_date
),
employment_records AS (
    FROM dated_employments
    WHERE company_id IS NOT NULL AND person_id IS NOT NULL AND (end_date IS NULL OR end_day IS NOT NULL)
),

-- The graph of the first load.
organizations AS (
    FROM company_records WHERE load_no = 1 QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY seq DESC) = 1
),
subsidiaries AS (
    FROM acquisition_records WHERE load_no = 1
    QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY seq DESC) = 1
),
persons AS (
    FROM employment_records WHERE load_no = 1 QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
),
stints AS (
    FROM employment_records WHERE load_no = 1
    QUALIFY row_number() OVER (PARTITION BY person_id, company_id, start_day ORDER BY seq DESC) = 1
),
known AS (SELECT company_id FROM organizations),
deals AS (
    SELECT DISTINCT parent_company_id AS parent, acquired_company_id AS acquired
    FROM acquisition_records WHERE load_no = 1 AND parent_company_id IN (FROM known)
),
deal_arcs AS (SELECT parent AS src, acquired AS dst FROM deals UNION SELECT acquired, parent FROM deals),
jobs AS (SELECT DISTINCT person_id, company_id, ended FROM stints WHERE company_id IN (FROM known)),
links AS (SELECT DISTINCT person_id, company_id FROM jobs),
edges AS (
    SELECT 'ACQUIRED' AS edge_type, parent AS src_id, acquired AS dst_id FROM deals
    UNION ALL SELECT if(ended, 'EX_EMPLOYEE_OF', 'WORKS_AT'), person_id, company_id FROM jobs
),
moved_people AS (
    SELECT person_id, f.company_id AS former_company_id, c.company_id AS current_company_id
    FROM jobs f JOIN jobs c USING (person_id) WHERE f.ended AND NOT c.ended AND f.company_id <> c.company_id
),
covers AS (
    SELECT person_id, company_id, start_day AS first_day, least(end_day, DATE '2024-02-01') AS last_day, ended
    FROM stints WHERE first_day <= last_day
),
owners AS (
    SELECT acquired_company_id AS company_id, parent_company_id AS owner_id, merged_into_parent_company AS is_merged
    FROM acquisition_records WHERE load_no = 1 AND parent_company_id <> acquired_company_id
    QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY seq DESC) = 1
),
-- Every step up from each company, until the walk ends or comes back to where it has been.
owner_walks AS (
    WITH RECURSIVE walk AS (
        SELECT company_id, owner_id AS reached, [company_id] AS seen, coalesce(is_merged, false) AS all_merged FROM owners
        UNION ALL
        SELECT w.company_id, o.owner_id, list_append(seen, reached), all_merged AND coalesce(is_merged, false)
        FROM walk w JOIN owners o ON o.company_id = reached WHERE NOT list_contains(seen, reached))
    SELECT company_id, reached, len(seen)::INT AS hops, all_merged FROM walk
),
top_owners AS (FROM owner_walks WHERE reached NOT IN (SELECT company_id FROM owners)),
chains AS (
    WITH RECURSIVE up(company_id, acquirer_id, hops) USING KEY (company_id, acquirer_id) AS (
        SELECT acquired, parent, 1 FROM deals
        UNION ALL
        SELECT DISTINCT u.company_id, parent, u.hops + 1 FROM up u JOIN deals ON acquired = u.acquirer_id
        WHERE NOT EXISTS (FROM recurring.up r WHERE r.company_id = u.company_id AND r.acquirer_id = parent))
    FROM up WHERE company_id <> acquirer_id
),
name_vertices AS (
    SELECT company_id, replace(company_name, ' ', '_') AS vertex FROM organizations WHERE company_name IS NOT NULL
),
name_pairs AS (
    SELECT p.vertex AS a, c.vertex AS b
    FROM acquisitions JOIN name_vertices p ON p.company_id = parent_company_id JOIN name_vertices c ON c.company_id = acquired_company_id
    UNION
    SELECT vertex, replace(concat(person_id, ':', employment_title), ' ', '_')
    FROM employments JOIN name_vertices USING (company_id) WHERE person_id IS NOT NULL
),
-- The stored edges after both loads.
updated_edges AS (
    WITH second_edges AS (
        SELECT 'ACQUIRED' AS edge_type, parent_company_id AS src_id, acquired_company_id AS dst_id
        FROM acquisition_records WHERE load_no = 2 AND parent_company_id IN (SELECT company_id FROM company_records)
        UNION
        SELECT if(ended, 'EX_EMPLOYEE_OF', 'WORKS_AT'), person_id, company_id
        FROM employment_records WHERE company_id IN (SELECT company_id FROM company_records)
        QUALIFY max(load_no) OVER (PARTITION BY person_id, company_id) = 2
            AND row_number() OVER (PARTITION BY person_id, company_id, start_day ORDER BY load_no DESC, seq DESC) = 1
    ),
    retired AS (
        SELECT 'WORKS_AT', src_id, dst_id FROM second_edges WHERE edge_type = 'EX_EMPLOYEE_OF' EXCEPT FROM second_edges
    )
    SELECT edge_type, src_id, dst_id, min(loaded_at) AS created
    FROM (SELECT *, 1 AS load_no FROM (FROM edges EXCEPT FROM retired) UNION ALL SELECT *, 2 FROM second_edges)
    JOIN loads USING (load_no)
    GROUP BY ALL
),
matches AS (
    SELECT question_id, kind, o.company_id FROM questions q JOIN organizations o ON CASE
        WHEN q.company_id IS NOT NULL THEN q.company_id = o.company_id
        WHEN q.company_name = '' THEN false
        WHEN is_partial THEN contains(lower(o.company_name), lower(q.company_name))
        ELSE lower(o.company_name) = lower(q.company_name) END
)
