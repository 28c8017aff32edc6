-- Each purchase's highest version among those that the feeds give.
SELECT DISTINCT ON (purchase_id) *
FROM ${version_history}
ORDER BY purchase_id, version_number DESC
