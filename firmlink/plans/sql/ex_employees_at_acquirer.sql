SELECT m.*, f.company_name AS former_name, c.company_name AS current_name
FROM moved_people m JOIN deals ON parent = current_company_id AND acquired = former_company_id
JOIN organizations f ON f.company_id = acquired JOIN organizations c ON c.company_id = parent
