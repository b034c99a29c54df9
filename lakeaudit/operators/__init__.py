"""DataFrame-to-DataFrame operators: profiling, raw-data checks, staging and data tests."""
