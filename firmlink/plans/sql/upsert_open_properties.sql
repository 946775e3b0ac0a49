SELECT company_id, f.key AS property_name, f.value ->> '$' AS property_value
FROM last_filed_companies, json_each(element) f WHERE f.type <> 'NULL'
