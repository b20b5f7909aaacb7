"""DataFrame operators of the posting store: joins, filters, rankings, trends, dedup, tagging, runs."""
