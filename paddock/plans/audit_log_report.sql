-- Every audited load, latest run first.
SELECT * FROM audit_log ORDER BY run_date DESC NULLS LAST
