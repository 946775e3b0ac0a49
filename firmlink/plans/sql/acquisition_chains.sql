SELECT company_id, acquirer_id, hops FROM chains
