"""Multi-step jobs that connect sources to operators and can be stopped, resumed and rerun."""
