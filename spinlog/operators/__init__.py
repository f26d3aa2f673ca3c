"""DataFrame → DataFrame operators: ranking, charts, merge, checks, history, listening and export."""
