"""DataFrame operators: recency order, SQL-text join, pages and ranks, per-key choice, width checks, layouts."""
