"""Tree-based learners on Spark ML, with leakage-free validation."""
