"""Generic DataFrame operators: survivorship, matching, loads, checks, profiling."""
