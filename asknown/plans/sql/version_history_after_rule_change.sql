-- The versions that the feeds give when one more status voids purchases after the March close.
SELECT * FROM ${version_history voiding_statuses=voiding_statuses_after_rule_change}
