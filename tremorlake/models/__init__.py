"""Models fitted with Spark aggregations. Each is a small dataclass that scores rows using native expressions."""

# Default maximum number of passes over the data for an iterative fit. Each fit reports whether it converged.
MAX_ITERATIONS = 100
