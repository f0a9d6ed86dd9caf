"""DataFrame-to-DataFrame operators: cleaning, joins, metrics, rankings and more."""
