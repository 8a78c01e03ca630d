SELECT feed, message_id, payload, reason FROM judged_payloads WHERE origin = 'delivered' AND reason IS NOT NULL
