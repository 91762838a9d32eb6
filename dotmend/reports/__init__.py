"""Read-only audits and summaries, implemented as DataFrame transformations."""
