"""End-to-end jobs: cohorts, units, CUPED and power wired to tables, and their outputs."""
