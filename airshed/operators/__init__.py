"""DataFrame -> DataFrame operators of the daily air-quality report."""
