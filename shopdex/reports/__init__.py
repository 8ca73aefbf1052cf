"""Directory summaries for dashboards, audits and manual review."""
