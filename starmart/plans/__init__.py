"""Jobs and reports built from the operators: the star schema, listening analytics,
audits, checks, loads, exports and rental reports."""
