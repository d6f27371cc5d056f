"""DataFrame-to-DataFrame building blocks the jobs are composed of."""
