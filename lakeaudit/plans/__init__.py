"""Composite jobs: recorded profiling runs, audit history and its reports,
staging builds and the nightly refresh chain."""
