"""DataFrame-to-DataFrame operators: cleaning, models, joins, checks, reports."""
