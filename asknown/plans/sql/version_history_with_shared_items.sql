-- The versions that the feeds give when items are linked by item id.
SELECT * FROM ${version_history events_in_force=events_in_force_with_shared_items}
