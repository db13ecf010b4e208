"""End-to-end jobs that chain operators and models, report results and write their output."""
