"""DataFrame -> DataFrame operators for traffic data."""
