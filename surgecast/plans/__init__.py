"""End-to-end jobs built from the operators: surcharge, dashboard, reports and incremental runs."""
