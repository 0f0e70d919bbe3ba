"""DataFrame operators shared by the jobs: joins, aggregates, checks, text and merges."""
