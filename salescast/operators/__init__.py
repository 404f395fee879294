"""DataFrame-to-DataFrame steps: marts, daily series, features, splits, checks and evaluation."""
