"""End-to-end jobs, from input paths to output tables: KPI jobs, their reports and table maintenance."""
