-- The action log, unchanged.
SELECT * FROM visit_actions
