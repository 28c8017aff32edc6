-- Each purchase's first header day, beside the first day of each component.
WITH firsts AS (SELECT feed, purchase_id, min(transaction_date) AS day FROM ${all_events} GROUP BY ALL)
SELECT h.purchase_id, h.component, h.day AS first_seen, c.day AS arrived_on
FROM (
    SELECT *, unnest(['product_item', 'purchase_extra_info']) AS component
    FROM firsts
    WHERE feed = 'purchase' AND purchase_id IS NOT NULL
) h
LEFT JOIN firsts c ON c.purchase_id = h.purchase_id AND c.feed = h.component
