SELECT question_id, m.company_id, acquirer_id, company_name AS acquirer_name, hops
FROM matches m JOIN chains USING (company_id) JOIN organizations o ON o.company_id = acquirer_id
WHERE kind = 'acquirer'
