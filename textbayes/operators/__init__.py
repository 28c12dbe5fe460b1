"""DataFrame-to-DataFrame operators: corpus preparation, counting, fitting, scoring."""
