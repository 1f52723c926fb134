"""DataFrame operators: reports, current views, order analytics, quality checks."""
