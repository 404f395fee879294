"""County encoding, boosted-tree and seasonal forecasters, and model artifacts."""
