-- The record of every valid row of the message tables, redeliveries included.
SELECT * FROM judged_payloads WHERE origin = 'delivered' AND reason IS NULL
