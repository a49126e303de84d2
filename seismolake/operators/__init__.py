"""DataFrame -> DataFrame steps: event and weather preparation, joins,
quality checks and the analytical queries."""
