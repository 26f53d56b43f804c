"""DataFrame -> DataFrame steps: renames, rate reshaping, joins, aggregates and audits."""
