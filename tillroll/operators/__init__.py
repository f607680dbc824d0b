"""DataFrame-to-DataFrame operators: validation, cleaning, keys, star, audits, reports."""
