-- The distinct identities of each account.
SELECT DISTINCT customer_id, external_link_id FROM identity_map WHERE external_link_id IS NOT NULL
