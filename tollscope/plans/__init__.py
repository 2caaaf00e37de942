"""Multi-step batch jobs that persist their results and are safe to rerun."""
