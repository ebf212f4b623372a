-- Distinct crew visits that deliver a product.
SELECT DISTINCT main_id, start_time
FROM crm_deliveries
WHERE contains(services, '.project.')
