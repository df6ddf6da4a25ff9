"""Multi-step batch jobs that write tables. Each can be safely interrupted and rerun."""
