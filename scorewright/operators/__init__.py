"""DataFrame operators: joins, scoring, statistics, exports and event merges."""
