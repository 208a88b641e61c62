"""Query patterns that keep partitions balanced when keys are heavily skewed."""
