"""Multi-step jobs that write tables: refreshes, builds and reports."""
