SELECT company_id, owner_id, reached AS ultimate_parent_id, hops FROM owners LEFT JOIN top_owners USING (company_id)
