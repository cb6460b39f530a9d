"""Workflows that orchestrate the other packages: suites, end-to-end loads and concurrency tests."""
