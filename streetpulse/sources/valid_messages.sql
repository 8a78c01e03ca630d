-- The record of every valid message, redeliveries once.
SELECT DISTINCT ON (feed, message_id) * FROM valid_deliveries
